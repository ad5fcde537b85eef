SELECT load_id, linea, ben_tipo_id, ben_id
FROM judged_lines
WHERE list_contains(broken, 'R02')
