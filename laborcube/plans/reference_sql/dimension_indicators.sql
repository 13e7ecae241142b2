-- uses: cube
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, dimension, P3271_label, population,
       labour_force, inactive, working_age, employed, unemployed, informal, unemployment_rate, employment_rate,
       participation_rate, informality_rate, median_income
FROM cube WHERE dimension = 'sexo'
