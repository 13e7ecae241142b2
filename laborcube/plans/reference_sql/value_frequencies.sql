-- uses: persons
SELECT variable, value, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT 'MES' AS variable, CAST(MES AS VARCHAR) AS value FROM persons UNION ALL
  SELECT 'OCI', CAST(OCI AS VARCHAR) FROM persons UNION ALL
  SELECT 'DSI', CAST(DSI AS VARCHAR) FROM persons UNION ALL
  SELECT 'FT', CAST(FT AS VARCHAR) FROM persons UNION ALL
  SELECT 'FFT', CAST(FFT AS VARCHAR) FROM persons UNION ALL
  SELECT 'AREA', AREA FROM persons)
GROUP BY variable, value
