-- uses: mappings
, cols AS (SELECT unnest(['DIRECTORIO', 'SECUENCIA_P', 'ORDEN', 'HOGAR', 'PER', 'year', 'MES', 'DPTO', 'AREA', 'CLASE',
                          'P3271', 'P6040', 'P6070', 'P3042', 'PT', 'PET', 'FT', 'FFT', 'OCI', 'DSI', 'P6240', 'P6430',
                          'RAMA2D_R4', 'RAMA4D_R4', 'OFICIO_C8', 'P6090', 'P6100', 'P6110', 'P6450', 'P6920', 'P6930',
                          'P6940', 'P3045S1', 'P3046', 'P3069', 'P6765', 'P3065', 'P3066', 'P3067', 'P3067S1',
                          'P3067S2', 'P6775', 'P3068', 'P6500', 'FEX_C18']) AS name),
tagged AS (SELECT name, name IN (SELECT variable FROM mappings) AS mapped FROM cols)
SELECT CAST(count(*) AS BIGINT) AS n_columns, CAST(count(*) FILTER (WHERE mapped) AS BIGINT) AS n_mapped,
       CAST(count(*) FILTER (WHERE NOT mapped) AS BIGINT) AS n_unmapped,
       CAST((SELECT count(DISTINCT nombre_variable) FROM cb_clean WHERE nombre_variable NOT IN (SELECT name FROM cols))
            AS BIGINT) AS n_dictionary_only,
       count(*) FILTER (WHERE mapped) / count(*) AS coverage,
       coalesce(list_slice(list_sort(list(name) FILTER (WHERE NOT mapped)), 1, 50), []) AS unmapped
FROM tagged
