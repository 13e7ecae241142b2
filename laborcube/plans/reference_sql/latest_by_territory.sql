-- uses: cube
SELECT DPTO_label AS place, arg_max(unemployment_rate, make_date(year, month, 1)) AS value,
       max(make_date(year, month, 1)) AS period
FROM cube
WHERE dimension = 'departamento' AND year IS NOT NULL AND month IS NOT NULL AND DPTO_label IS NOT NULL
  AND unemployment_rate IS NOT NULL
GROUP BY DPTO_label
