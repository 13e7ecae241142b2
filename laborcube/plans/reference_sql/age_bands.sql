SELECT P6040,
       CASE WHEN P6040 >= 65 THEN '65+' WHEN P6040 >= 15 THEN
         CAST(15 + 5 * ((P6040 - 15) // 5) AS VARCHAR) || '-' || CAST(19 + 5 * ((P6040 - 15) // 5) AS VARCHAR)
       END AS grupo_edad,
       CAST(count(*) AS BIGINT) AS n_rows, sum(FEX_C18) AS weight
FROM survey_persons GROUP BY P6040
