SELECT tit_tipo_id, tit_id, anio, mes, nov_tipo, count(DISTINCT load_id) AS load_count, count(*) AS line_count,
    first_load_id, max(load_id) AS last_load_id,
    ifnull(sum(nov_valor_neto) FILTER (load_id > first_load_id), 0) AS rebilled_net
FROM (
    SELECT *, min(load_id) OVER (PARTITION BY tit_tipo_id, tit_id, anio, mes, nov_tipo) AS first_load_id
    FROM active_lines
    WHERE cnt_duplicados > 0
)
GROUP BY ALL
HAVING load_count > 1
