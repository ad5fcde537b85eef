WITH pairs AS (
    SELECT DISTINCT load_id, lag(load_id) OVER (PARTITION BY nombre_archivo ORDER BY load_id) AS previous_load_id
    FROM (SELECT DISTINCT load_id, nombre_archivo FROM loads)
    WHERE load_id IS NOT NULL AND nombre_archivo <> 'initial_base.csv'
    QUALIFY previous_load_id IS NOT NULL
), compared AS (
    SELECT p.*, l.load_id = p.load_id AS newer, cod_usuario, nov_tipo, nov_fec_ini_periodo,
        ifnull(nov_valor_neto, 0) AS net, row(*COLUMNS('^(tit|ben|nov|cod|ser)_')) AS content
    FROM pairs p
    JOIN typed_lines l ON l.load_id IN (p.load_id, p.previous_load_id)
)
SELECT load_id, previous_load_id, cod_usuario, nov_tipo, nov_fec_ini_periodo,
    CASE WHEN bool_and(newer) THEN 'added' WHEN bool_or(newer) THEN 'changed' ELSE 'removed' END AS change_kind,
    count(*) FILTER (NOT newer) AS lines_before, count(*) FILTER (newer) AS lines_after,
    sum(if(newer, net, -net)) AS net_change
FROM compared
GROUP BY ALL
HAVING list_sort(list(content) FILTER (newer)) IS DISTINCT FROM list_sort(list(content) FILTER (NOT newer))
