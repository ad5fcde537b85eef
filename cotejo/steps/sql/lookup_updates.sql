SELECT * EXCLUDE (mv_encontrado) FROM update_matches
