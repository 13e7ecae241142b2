-- uses: cube
, c AS (SELECT * FROM cube WHERE dimension = 'ciudad' AND year IS NOT NULL AND month IS NOT NULL AND AREA_label IS NOT NULL),
means AS (SELECT 'employed' AS measure, AREA_label AS city, avg(employed) AS value FROM c GROUP BY AREA_label
          UNION ALL SELECT 'unemployed', AREA_label, avg(unemployed) FROM c GROUP BY AREA_label),
top AS (SELECT measure, CAST(row_number() OVER (PARTITION BY measure ORDER BY value DESC NULLS LAST, city) AS INTEGER)
               AS rank, city, value FROM means)
SELECT measure, rank, city, value FROM top WHERE rank <= 12
