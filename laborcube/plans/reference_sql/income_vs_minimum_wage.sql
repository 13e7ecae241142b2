-- uses: cube
, e AS (SELECT * FROM cube WHERE dimension = 'educacion' AND year IS NOT NULL AND month IS NOT NULL),
wy AS (SELECT year AS wage_year FROM e GROUP BY year ORDER BY count(*) DESC, year LIMIT 1),
mw AS (SELECT coalesce((SELECT amount FROM minimum_wages w, wy WHERE w.year = wy.wage_year),
                       (SELECT amount FROM minimum_wages ORDER BY year DESC LIMIT 1)) AS minimum_wage),
m AS (SELECT P3042_label AS education, avg(employed) AS employed_mean, avg(median_income) AS income_mean FROM e
      WHERE P3042_label IS NOT NULL GROUP BY P3042_label)
SELECT education, employed_mean, income_mean, CAST(wage_year AS INTEGER) AS wage_year, minimum_wage,
       CASE WHEN income_mean IS NOT NULL THEN income_mean < minimum_wage END AS below_minimum
FROM m, wy, mw
