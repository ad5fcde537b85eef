SELECT load_id, linea, cnt_duplicados, failed_rules, estado_validacion_manual FROM judged_lines
