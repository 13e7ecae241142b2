-- uses: labelled
SELECT DIRECTORIO, SECUENCIA_P, ORDEN, year, MES, DPTO, AREA, RAMA2D_R4, P6430, P3271, CLASE, P6070, P3042,
       DPTO_label, AREA_label, RAMA2D_R4_label, P6430_label, P3271_label, CLASE_label, P6070_label, P3042_label
FROM labelled
