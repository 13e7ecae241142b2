-- uses: cube
, means AS (SELECT RAMA2D_R4_label AS sector, avg(employed) AS employed_mean FROM cube
            WHERE dimension = 'sector' AND year IS NOT NULL AND month IS NOT NULL AND RAMA2D_R4_label IS NOT NULL
            GROUP BY RAMA2D_R4_label),
top AS (SELECT CAST(row_number() OVER (ORDER BY employed_mean DESC NULLS LAST, sector) AS INTEGER) AS rank,
                  sector, employed_mean FROM means)
SELECT rank, sector, employed_mean FROM top WHERE rank <= 14
