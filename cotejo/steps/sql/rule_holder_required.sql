SELECT load_id, linea, tit_tipo_id, tit_id
FROM judged_lines
WHERE list_contains(broken, 'R01')
