-- uses: codebook
SELECT row_order, nombre_variable, etiqueta_variable, descripcion, pregunta_literal, tipo_variable,
       codigo_categoria, categoria
FROM cb_clean
