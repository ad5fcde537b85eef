SELECT load_id, linea, calc_nov_valor_con_dcto, mv_iva_pct, calc_nov_iva FROM audited_rows
