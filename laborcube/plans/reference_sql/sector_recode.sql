SELECT RAMA2D_R4,
       CASE WHEN RAMA2D_R4 = 0 THEN 'No clasificado'
            WHEN RAMA2D_R4 BETWEEN 1 AND 3 THEN 'Agro, caza, pesca'
            WHEN RAMA2D_R4 BETWEEN 5 AND 9 OR RAMA2D_R4 BETWEEN 35 AND 39 THEN 'Electricidad, gas, agua, desechos'
            WHEN RAMA2D_R4 BETWEEN 10 AND 33 THEN 'Industria manufacturera'
            WHEN RAMA2D_R4 BETWEEN 41 AND 43 THEN 'Construccion'
            WHEN RAMA2D_R4 BETWEEN 45 AND 47 THEN 'Comercio y reparacion vehiculos'
            WHEN RAMA2D_R4 BETWEEN 49 AND 53 THEN 'Transporte y almacenamiento'
            WHEN RAMA2D_R4 BETWEEN 55 AND 56 THEN 'Alojamiento y comida'
            WHEN RAMA2D_R4 BETWEEN 58 AND 63 THEN 'Informacion y comunicaciones'
            WHEN RAMA2D_R4 BETWEEN 64 AND 66 THEN 'Financieras y seguros'
            WHEN RAMA2D_R4 = 68 THEN 'Inmobiliarias'
            WHEN RAMA2D_R4 BETWEEN 69 AND 82 THEN 'Profesionales, cientificas y tecnicas'
            WHEN RAMA2D_R4 BETWEEN 84 AND 88 THEN 'Administracion publica, educacion, salud'
            WHEN RAMA2D_R4 BETWEEN 90 AND 99 THEN 'Artes, recreacion y otros servicios' END AS sector,
       CAST(count(*) AS BIGINT) AS n_rows, sum(FEX_C18) AS weight
FROM survey_persons GROUP BY RAMA2D_R4
