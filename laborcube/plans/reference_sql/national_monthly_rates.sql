-- uses: persons
, t AS (
  SELECT year, MES AS month,
         sum(FEX_C18) AS working_age,
         sum(coalesce(OCI, 0) * FEX_C18) AS employed,
         sum(coalesce(DSI, 0) * FEX_C18) AS unemployed
  FROM persons WHERE P6040 >= 15 GROUP BY year, MES)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, working_age, employed, unemployed,
       CASE WHEN employed + unemployed <> 0 THEN 100 * unemployed / (employed + unemployed) END AS unemployment_rate,
       CASE WHEN working_age <> 0 THEN 100 * employed / working_age END AS employment_rate,
       CASE WHEN working_age <> 0 THEN 100 * (employed + unemployed) / working_age END AS participation_rate
FROM t
