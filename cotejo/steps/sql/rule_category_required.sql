SELECT load_id, linea, nov_grupo_etario, nov_tipo
FROM judged_lines
WHERE list_contains(broken, 'R03')
