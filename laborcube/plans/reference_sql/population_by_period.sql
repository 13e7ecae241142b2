-- uses: cube
, p AS (SELECT make_date(year, month, 1) AS period, sum(population) AS population FROM cube
        WHERE dimension = 'sexo' AND year IS NOT NULL AND month IS NOT NULL GROUP BY year, month)
SELECT period, population, lag(population) OVER (ORDER BY period) AS previous,
       period = (SELECT max(period) FROM p) AS is_latest
FROM p
