SELECT upload_day, count(DISTINCT load_id) AS load_count,
    count(*) FILTER (outcome = 'OK') AS ok_lines,
    count(*) FILTER (outcome = 'NO OK') AS no_ok_lines,
    count(*) FILTER (outcome = 'UNREADABLE') AS unreadable_lines,
    ifnull(sum(nov_valor_neto) FILTER (outcome = 'NO OK'), 0) AS rejected_net
FROM (
    SELECT load_id, min(fecha_carga)::DATE AS upload_day
    FROM loads
    WHERE estado = 1 AND load_id IS NOT NULL AND fecha_carga IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT load_id, estado_validacion_manual AS outcome, nov_valor_neto FROM judged_lines
    UNION ALL
    SELECT load_id, 'UNREADABLE', NULL FROM candidate_lines WHERE NOT readable
) USING (load_id)
GROUP BY ALL
