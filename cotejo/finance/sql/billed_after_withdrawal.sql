SELECT load_id, linea, l.cod_usuario, nov_fec_ini_periodo, nov_valor_neto,
    max(fecha_novedad) FILTER (tipo_novedad_diaria = 'RET' AND fecha_novedad < nov_fec_ini_periodo) AS withdrawn_on
FROM active_lines l
JOIN named_updates u ON u.cod_usuario = l.cod_usuario AND fecha_novedad <= nov_fec_ini_periodo
WHERE nov_tipo IN ('AJE_POS', 'AJE_INC')
GROUP BY line_no, load_id, linea, l.cod_usuario, nov_fec_ini_periodo, nov_valor_neto
HAVING withdrawn_on IS NOT NULL
    AND (max(fecha_novedad) FILTER (tipo_novedad_diaria = 'INGRESO') < withdrawn_on) IS NOT FALSE
