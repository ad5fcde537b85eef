SELECT load_id, linea, cod_usuario, ben_tipo_id, ben_id, ben_tipo_id_cross, ben_id_cross, aud_mv_ok_doc_ben
FROM audited_rows
