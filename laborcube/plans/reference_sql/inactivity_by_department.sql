-- uses: cube
SELECT year, month, DPTO_label, CASE WHEN working_age <> 0 THEN 100 * inactive / working_age END AS inactivity_rate
FROM cube WHERE dimension = 'departamento'
