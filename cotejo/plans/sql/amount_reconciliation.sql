SELECT load_id, linea, cod_usuario, mv_iva_pct, COLUMNS('^calc_'), COLUMNS('^aud_arch_') FROM audited_rows
