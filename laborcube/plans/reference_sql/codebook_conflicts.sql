-- uses: codebook
SELECT nombre_variable, codigo_categoria, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT categoria) AS BIGINT) AS n_labels, arg_min(categoria, row_order) AS first_label
FROM cb_distinct WHERE codigo_categoria <> ''
GROUP BY nombre_variable, codigo_categoria HAVING count(*) >= 2
