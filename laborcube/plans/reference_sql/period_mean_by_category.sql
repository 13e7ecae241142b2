-- uses: cube
SELECT P3042_label AS label, avg(employed) AS mean_value, CAST(count(employed) AS BIGINT) AS n_values FROM cube
WHERE dimension = 'educacion' AND year IS NOT NULL AND month IS NOT NULL AND P3042_label IS NOT NULL
GROUP BY P3042_label
