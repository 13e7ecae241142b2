-- uses: codebook
SELECT nombre_variable, etiqueta_variable, descripcion, pregunta_literal, tipo_variable
FROM cb_clean c
WHERE row_order = (SELECT min(row_order) FROM cb_clean d WHERE d.nombre_variable = c.nombre_variable)
