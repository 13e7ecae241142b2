-- uses: cube
, m AS (SELECT 'sexo' AS dimension, P3271_label AS label, avg(population) AS mean_population FROM cube
        WHERE dimension = 'sexo' AND year IS NOT NULL AND month IS NOT NULL AND P3271_label IS NOT NULL GROUP BY P3271_label
        UNION ALL
        SELECT 'clase', CLASE_label, avg(population) FROM cube
        WHERE dimension = 'clase' AND year IS NOT NULL AND month IS NOT NULL AND CLASE_label IS NOT NULL GROUP BY CLASE_label)
SELECT dimension, label, mean_population, 100 * mean_population / sum(mean_population) OVER (PARTITION BY dimension) AS share
FROM m
