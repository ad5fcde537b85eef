SELECT load_id, linea, COLUMNS('^(tit|ben|nov|cod|ser)_'), anio, mes
FROM active_lines
WHERE accepted
QUALIFY load_id = max(load_id) OVER (PARTITION BY tit_tipo_id, tit_id, anio, mes, nov_tipo)
