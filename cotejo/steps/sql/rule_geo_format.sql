SELECT load_id, linea, ser_dpto, ser_ciudad
FROM judged_lines
WHERE list_contains(broken, 'R11')
