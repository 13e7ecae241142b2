-- uses: cube
, nat AS (SELECT arg_max(unemployment_rate, make_date(year, month, 1)) AS national_rate FROM cube
          WHERE dimension = 'nacional' AND year IS NOT NULL AND month IS NOT NULL),
deps AS (SELECT DPTO_label, arg_max(unemployment_rate, make_date(year, month, 1)) AS unemployment_rate FROM cube
         WHERE dimension = 'departamento' AND year IS NOT NULL AND month IS NOT NULL AND DPTO_label IS NOT NULL
           AND unemployment_rate IS NOT NULL GROUP BY DPTO_label)
SELECT DPTO_label, unemployment_rate, national_rate, unemployment_rate - national_rate AS gap FROM deps, nat
