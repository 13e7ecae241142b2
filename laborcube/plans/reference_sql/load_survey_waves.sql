-- uses: persons
SELECT DIRECTORIO, SECUENCIA_P, ORDEN, HOGAR, PER, year, MES, DPTO, AREA, CLASE, P3271, P6040, P6070, P3042,
       PT, PET, FT, FFT, OCI, DSI, P6240, P6430, RAMA2D_R4, RAMA4D_R4, OFICIO_C8, P6090, P6100, P6110, P6450,
       P6920, P6930, P6940, P3045S1, P3046, P3069, P6765, P3065, P3066, P3067, P3067S1, P3067S2, P6775, P3068,
       P6500, FEX_C18
FROM persons
