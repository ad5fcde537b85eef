SELECT load_id, linea, broken[1] AS deciding_rule FROM judged_lines
