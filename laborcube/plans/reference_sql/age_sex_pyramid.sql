-- uses: cube
, s AS (SELECT * FROM cube WHERE dimension = 'sexo_edad' AND year IS NOT NULL AND month IS NOT NULL),
latest AS (SELECT * FROM s WHERE make_date(year, month, 1) = (SELECT max(make_date(year, month, 1)) FROM s)
             AND grupo_edad IS NOT NULL AND P3271_label IS NOT NULL),
cells AS (SELECT grupo_edad, P3271_label AS sex, sum(coalesce(population, 0)) AS value FROM latest GROUP BY ALL),
grid AS (SELECT b.grupo_edad, x.sex FROM (SELECT DISTINCT sex FROM cells) x,
         (SELECT unnest(['15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65+'])
          AS grupo_edad) b),
full_grid AS (SELECT g.grupo_edad, g.sex, coalesce(c.value, 0) AS value FROM grid g
              LEFT JOIN cells c ON c.grupo_edad = g.grupo_edad AND c.sex = g.sex)
SELECT grupo_edad, sex, value, 100 * value / (SELECT sum(value) FROM full_grid) AS share FROM full_grid
WHERE (SELECT sum(value) FROM full_grid) > 0
