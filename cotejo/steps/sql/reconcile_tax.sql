SELECT load_id, linea, nov_iva, calc_nov_iva, aud_arch_ok_12 FROM audited_rows
