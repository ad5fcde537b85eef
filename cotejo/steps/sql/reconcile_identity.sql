SELECT load_id, linea, cod_usuario, aud_mv_ok_doc_ben FROM audited_rows
