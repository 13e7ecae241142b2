-- uses: cube
, inc AS (SELECT make_date(year, month, 1) AS period FROM cube
          WHERE dimension = 'sexo' AND year IS NOT NULL AND month IS NOT NULL AND P3271_label IS NOT NULL
            AND median_income IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series((SELECT min(period) FROM inc), (SELECT max(period) FROM inc),
                                            INTERVAL 1 MONTH)) AS DATE) AS period)
SELECT c.period, coalesce(w.amount, (SELECT amount FROM minimum_wages ORDER BY year DESC LIMIT 1)) AS minimum_wage
FROM cal c LEFT JOIN minimum_wages w ON w.year = year(c.period)
WHERE (SELECT count(*) FROM inc) > 0
