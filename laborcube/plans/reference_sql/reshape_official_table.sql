-- uses: none
WITH dummy AS (SELECT 1)
, long AS (UNPIVOT (SELECT * EXCLUDE (c0) FROM official_grid) ON COLUMNS(* EXCLUDE (row_order))
                INTO NAME col VALUE cell),
cells AS (SELECT row_order, col, CAST(substr(col, 2) AS INTEGER) AS j,
                 regexp_replace(cell, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS t FROM long),
years AS (SELECT col, CAST(t AS INTEGER) AS year FROM cells WHERE row_order = 0 AND regexp_full_match(t, '[+-]?[0-9]+')),
months AS (SELECT col, list_position(['Ene', 'Feb', 'Mar', 'Abr', 'May', 'Jun', 'Jul', 'Ago', 'Sep', 'Oct', 'Nov', 'Dic'], t)
                  AS month FROM cells WHERE row_order = 1),
periods AS (SELECT y.col, y.year, m.month FROM years y JOIN months m ON y.col = m.col WHERE m.month > 0),
named AS (SELECT row_order, CASE regexp_replace(c0, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')
            WHEN 'Tasa Global de Participación (TGP)' THEN 'tgp_rate' WHEN 'Tasa de Ocupación (TO)' THEN 'to_rate'
            WHEN 'Tasa de Desocupación (TD)' THEN 'td_rate' WHEN 'Población total' THEN 'population'
            WHEN 'Población en edad de trabajar (PET)' THEN 'working_age' WHEN 'Fuerza de trabajo' THEN 'labour_force'
            WHEN 'Población ocupada' THEN 'employed' WHEN 'Población desocupada' THEN 'unemployed' END AS indicator
          FROM official_grid WHERE row_order NOT IN (0, 1)),
chosen AS (SELECT indicator, max(row_order) AS row_order FROM named WHERE indicator IS NOT NULL GROUP BY indicator),
vals AS (SELECT p.year, p.month, ch.indicator, c.j,
                CASE WHEN regexp_full_match(c.t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(c.t AS DOUBLE) END AS value
         FROM cells c JOIN chosen ch ON c.row_order = ch.row_order JOIN periods p ON c.col = p.col),
per AS (SELECT DISTINCT year, month FROM periods),
official AS (SELECT per.year, per.month,
  arg_max(value, j) FILTER (WHERE indicator = 'tgp_rate') AS tgp_rate,
  arg_max(value, j) FILTER (WHERE indicator = 'to_rate') AS to_rate,
  arg_max(value, j) FILTER (WHERE indicator = 'td_rate') AS td_rate,
  arg_max(value, j) FILTER (WHERE indicator = 'population') AS population,
  arg_max(value, j) FILTER (WHERE indicator = 'working_age') AS working_age,
  arg_max(value, j) FILTER (WHERE indicator = 'labour_force') AS labour_force,
  arg_max(value, j) FILTER (WHERE indicator = 'employed') AS employed,
  arg_max(value, j) FILTER (WHERE indicator = 'unemployed') AS unemployed
  FROM per LEFT JOIN vals ON vals.year = per.year AND vals.month = per.month GROUP BY per.year, per.month)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, tgp_rate, to_rate, td_rate, population, working_age, labour_force, employed, unemployed FROM official
