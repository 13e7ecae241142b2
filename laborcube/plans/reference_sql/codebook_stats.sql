-- uses: codebook
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT nombre_variable) AS BIGINT) AS n_variables,
       CAST(count(DISTINCT CASE WHEN codigo_categoria <> '' THEN nombre_variable END) AS BIGINT) AS n_coded_variables
FROM cb_clean
