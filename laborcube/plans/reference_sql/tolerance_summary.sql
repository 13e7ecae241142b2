-- uses: cube
, t AS (SELECT round(abs(c.unemployment_rate - o.official), 9) AS diff,
               coalesce(round(abs(c.unemployment_rate - o.official), 9) <= 0.2, false) AS passed
        FROM cube c JOIN (SELECT DISTINCT year, month, official FROM official_unemployment) o
          ON c.year = o.year AND c.month = o.month WHERE c.dimension = 'nacional')
SELECT CAST(count(*) AS BIGINT) AS months, CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS passing,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE passed) / count(*) END AS pass_share,
       max(diff) AS max_diff, avg(diff) AS mean_diff
FROM t
