SELECT DISTINCT ON (line_no) load_id, linea, nov_valor_con_dcto, calc_nov_valor_con_dcto, aud_arch_ok_11
FROM audited_rows
