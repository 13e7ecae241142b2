-- uses: cube
, per AS (SELECT 'women' AS share, make_date(year, month, 1) AS period,
                 sum(CASE WHEN P3271_label = 'Mujer' THEN population ELSE 0 END) AS part, sum(population) AS total
          FROM cube WHERE dimension = 'sexo' AND year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
          UNION ALL
          SELECT 'urban', make_date(year, month, 1), sum(CASE WHEN CLASE_label = 'Urbano' THEN population ELSE 0 END),
                 sum(population)
          FROM cube WHERE dimension = 'clase' AND year IS NOT NULL AND month IS NOT NULL GROUP BY year, month),
r AS (SELECT *, row_number() OVER (PARTITION BY share ORDER BY period DESC) AS rn FROM per)
SELECT share, period, CASE WHEN total > 0 THEN 100 * part / total END AS value FROM r WHERE rn <= 2
