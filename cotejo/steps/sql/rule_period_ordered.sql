SELECT load_id, linea, nov_fec_ini_periodo, nov_fec_fin_periodo
FROM judged_lines
WHERE list_contains(broken, 'R08')
