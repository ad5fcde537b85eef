SELECT DISTINCT ON (line_no) load_id, linea, nov_valor_prorrateo, calc_nov_valor_prorrateo, aud_arch_ok_9
FROM audited_rows
