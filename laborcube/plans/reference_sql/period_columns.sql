-- uses: cube
SELECT DISTINCT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, make_date(year, month, 1) AS period,
       ['Ene', 'Feb', 'Mar', 'Abr', 'May', 'Jun', 'Jul', 'Ago', 'Sep', 'Oct', 'Nov', 'Dic'][month] AS month_abbr,
       CAST(month AS INTEGER) AS month_back
FROM cube WHERE year IS NOT NULL AND month IS NOT NULL
