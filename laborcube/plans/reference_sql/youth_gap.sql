-- uses: cube
SELECT grupo_edad_brecha, avg(unemployment_rate) AS mean_unemployment_rate FROM cube
WHERE dimension = 'edad_brecha' AND year IS NOT NULL AND month IS NOT NULL AND grupo_edad_brecha IS NOT NULL
GROUP BY grupo_edad_brecha
