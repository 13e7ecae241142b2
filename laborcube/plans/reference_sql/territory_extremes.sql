-- uses: cube
, latest AS (SELECT DPTO_label AS place, arg_max(unemployment_rate, make_date(year, month, 1)) AS value FROM cube
             WHERE dimension = 'departamento' AND year IS NOT NULL AND month IS NOT NULL AND DPTO_label IS NOT NULL
               AND unemployment_rate IS NOT NULL GROUP BY DPTO_label)
SELECT * FROM (SELECT 'highest' AS kind, place, value FROM latest ORDER BY value DESC, place LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'lowest' AS kind, place, value FROM latest ORDER BY value ASC, place LIMIT 1)
