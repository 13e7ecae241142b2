SELECT P6040, CASE WHEN P6040 >= 29 THEN '29+' WHEN P6040 >= 15 THEN '15-28' END AS grupo_edad_brecha,
       CAST(count(*) AS BIGINT) AS n_rows, sum(FEX_C18) AS weight
FROM survey_persons GROUP BY P6040
