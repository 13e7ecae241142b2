-- uses: cube
SELECT CAST(c.year AS INTEGER) AS year, CAST(c.month AS INTEGER) AS month, c.unemployment_rate AS computed,
       o.official, round(abs(c.unemployment_rate - o.official), 9) AS diff,
       coalesce(round(abs(c.unemployment_rate - o.official), 9) <= 0.2, false) AS passed
FROM cube c JOIN (SELECT DISTINCT year, month, official FROM official_unemployment) o
  ON c.year = o.year AND c.month = o.month
WHERE c.dimension = 'nacional'
