SELECT load_id, linea, estado_validacion_manual FROM judged_lines
