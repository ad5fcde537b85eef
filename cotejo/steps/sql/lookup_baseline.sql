SELECT load_id, linea, cod_usuario, ben_tipo_id_base, ben_id_base
FROM typed_lines
LEFT JOIN current_documents USING (cod_usuario)
