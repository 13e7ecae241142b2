-- uses: cube
, c AS (SELECT * FROM cube WHERE dimension = 'ciudad' AND year IS NOT NULL AND month IS NOT NULL),
n AS (SELECT 'population' AS measure, count(population) AS k FROM c UNION ALL
      SELECT 'labour_force', count(labour_force) FROM c UNION ALL SELECT 'inactive', count(inactive) FROM c UNION ALL
      SELECT 'working_age', count(working_age) FROM c UNION ALL SELECT 'employed', count(employed) FROM c UNION ALL
      SELECT 'unemployed', count(unemployed) FROM c UNION ALL SELECT 'informal', count(informal) FROM c UNION ALL
      SELECT 'unemployment_rate', count(unemployment_rate) FROM c UNION ALL
      SELECT 'employment_rate', count(employment_rate) FROM c UNION ALL
      SELECT 'participation_rate', count(participation_rate) FROM c UNION ALL
      SELECT 'informality_rate', count(informality_rate) FROM c UNION ALL
      SELECT 'median_income', count(median_income) FROM c)
SELECT measure, CAST(k AS BIGINT) AS n_values FROM n WHERE k > 0
