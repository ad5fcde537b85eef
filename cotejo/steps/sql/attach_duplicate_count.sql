SELECT load_id, linea, tit_tipo_id, tit_id, anio, mes, nov_tipo, cnt_duplicados FROM judged_lines
