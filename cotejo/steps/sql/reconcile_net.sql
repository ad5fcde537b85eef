SELECT load_id, linea, nov_valor_neto, calc_nov_valor_neto, aud_arch_ok_13 FROM audited_rows
