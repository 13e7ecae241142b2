-- uses: cube
, s AS (SELECT make_date(year, month, 1) AS period,
               max(CASE WHEN P3271_label = 'Mujer' THEN unemployment_rate END) AS td_women,
               max(CASE WHEN P3271_label = 'Hombre' THEN unemployment_rate END) AS td_men
        FROM cube WHERE dimension = 'sexo' AND year IS NOT NULL AND month IS NOT NULL GROUP BY year, month)
SELECT period, td_women, td_men, td_women - td_men AS gap FROM s
