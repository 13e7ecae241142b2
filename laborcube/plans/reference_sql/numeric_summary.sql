-- uses: persons
SELECT variable, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM (SELECT 'FEX_C18' AS variable, FEX_C18 AS value FROM persons UNION ALL
      SELECT 'P6500', P6500 FROM persons)
WHERE value IS NOT NULL AND isfinite(value)
GROUP BY variable
