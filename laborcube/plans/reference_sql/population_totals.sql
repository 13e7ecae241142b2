-- uses: labelled
SELECT CAST(year AS INTEGER) AS year, CAST(MES AS INTEGER) AS month, DPTO_label,
       sum(FEX_C18) AS population, sum(coalesce(FT, 0) * FEX_C18) AS labour_force,
       sum(coalesce(FFT, 0) * FEX_C18) AS inactive
FROM labelled WHERE DPTO_label IS NOT NULL
GROUP BY year, MES, DPTO_label
