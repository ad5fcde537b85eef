SELECT DISTINCT ON (line_no) load_id, linea, nov_dias_cobrados, nov_valor_prima_dia, calc_nov_valor_prorrateo
FROM audited_rows
