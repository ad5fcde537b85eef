SELECT DISTINCT ON (line_no) load_id, linea, cod_usuario, mv_encontrado FROM audited_rows
