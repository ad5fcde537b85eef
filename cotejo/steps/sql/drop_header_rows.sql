SELECT load_id, linea, valor, estado FROM candidate_cells
