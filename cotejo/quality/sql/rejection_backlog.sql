SELECT tit_tipo_id, tit_id, anio, mes, nov_tipo, last_load_id, max(load_id) FILTER (accepted) AS accepted_load_id,
    count(DISTINCT load_id) FILTER (NOT accepted) AS rejected_loads,
    count(*) FILTER (load_id = last_load_id AND NOT accepted) AS open_lines,
    ifnull(sum(nov_valor_neto) FILTER (load_id = last_load_id), 0) AS open_net
FROM (
    SELECT *, max(load_id) OVER (PARTITION BY tit_tipo_id, tit_id, anio, mes, nov_tipo) AS last_load_id
    FROM active_lines
    WHERE cnt_duplicados > 0
)
GROUP BY ALL
HAVING open_lines > 0
