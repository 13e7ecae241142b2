-- uses: cube
, ctx AS (SELECT * FROM cube WHERE dimension = 'nacional' AND year IS NOT NULL AND month IS NOT NULL)
SELECT CAST(month AS INTEGER) AS month,
       max(CASE WHEN year = 2022 THEN unemployment_rate END) AS rate_2022,
       max(CASE WHEN year = 2023 THEN unemployment_rate END) AS rate_2023,
       max(CASE WHEN year = 2024 THEN unemployment_rate END) AS rate_2024,
       max(CASE WHEN year = 2025 THEN unemployment_rate END) AS rate_2025
FROM ctx WHERE (SELECT count(DISTINCT year) FROM ctx) > 1
GROUP BY month
