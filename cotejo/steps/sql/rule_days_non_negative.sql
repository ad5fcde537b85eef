SELECT load_id, linea, nov_dias_cobrados
FROM judged_lines
WHERE list_contains(broken, 'R04')
