SELECT DISTINCT ON (line_no) load_id, linea, calc_nov_valor_prorrateo, nov_descuento, calc_nov_valor_con_dcto
FROM audited_rows
