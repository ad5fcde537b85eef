SELECT load_id, linea, calc_nov_valor_con_dcto, calc_nov_iva, calc_nov_valor_neto FROM audited_rows
