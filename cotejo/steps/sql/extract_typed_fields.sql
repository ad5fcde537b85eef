SELECT load_id, linea, COLUMNS('^(tit|ben|nov|cod|ser)_'), readable FROM candidate_lines
