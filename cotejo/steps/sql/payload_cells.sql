SELECT * EXCLUDE (valor, estado) FROM candidate_cells
