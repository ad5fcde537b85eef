SELECT load_id, linea, valor, estado FROM candidate_lines WHERE NOT readable
