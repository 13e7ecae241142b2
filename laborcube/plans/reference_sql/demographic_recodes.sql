SELECT P3042, P3271, CLASE,
       CASE WHEN P3042 = 1 THEN 'Sin nivel' WHEN P3042 IN (2, 3) THEN 'Primaria' WHEN P3042 = 4 THEN 'Secundaria'
            WHEN P3042 IN (5, 6) THEN 'Media' WHEN P3042 BETWEEN 7 AND 13 THEN 'Superior'
            WHEN P3042 = 99 THEN 'No sabe' END AS education_level,
       CASE P3271 WHEN 1 THEN 'Hombre' WHEN 2 THEN 'Mujer' END AS sex,
       CASE CLASE WHEN 1 THEN 'Urbana' WHEN 2 THEN 'Rural' END AS zone,
       CAST(count(*) AS BIGINT) AS n_rows, sum(FEX_C18) AS weight
FROM survey_persons GROUP BY P3042, P3271, CLASE
