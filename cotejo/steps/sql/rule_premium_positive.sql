SELECT load_id, linea, nov_valor_prima_dia
FROM judged_lines
WHERE list_contains(broken, 'R05')
