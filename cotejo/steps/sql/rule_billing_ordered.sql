SELECT load_id, linea, nov_fec_ini_facturacion, nov_fec_fin_facturacion
FROM judged_lines
WHERE list_contains(broken, 'R09')
