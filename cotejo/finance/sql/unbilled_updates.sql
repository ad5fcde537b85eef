SELECT e.*, count(*) FILTER (NOT accepted) AS rejected_lines
FROM (
    SELECT cod_usuario, tipo_novedad_diaria AS tipo_novedad, fecha_novedad, count(*) AS update_count
    FROM named_updates
    WHERE fecha_novedad IS NOT NULL
    GROUP BY ALL
) e
LEFT JOIN active_lines l
    ON l.cod_usuario = e.cod_usuario AND fecha_novedad BETWEEN nov_fec_ini_periodo AND nov_fec_fin_periodo
GROUP BY ALL
HAVING count(*) FILTER (accepted) = 0
