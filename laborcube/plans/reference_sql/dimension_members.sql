-- uses: cube
, c AS (SELECT * FROM cube WHERE year IS NOT NULL AND month IS NOT NULL)
SELECT DISTINCT 'label' AS kind, AREA_label AS member FROM c WHERE dimension = 'ciudad' AND AREA_label IS NOT NULL
UNION ALL SELECT DISTINCT 'year', CAST(year AS VARCHAR) FROM c
UNION ALL SELECT DISTINCT 'month', CAST(month AS VARCHAR) FROM c WHERE year = (SELECT max(year) FROM c)
