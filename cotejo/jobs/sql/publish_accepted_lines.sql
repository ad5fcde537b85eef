SELECT load_id, linea, COLUMNS('^(tit|ben|nov|cod|ser)_'), anio, mes FROM judged_lines WHERE accepted
