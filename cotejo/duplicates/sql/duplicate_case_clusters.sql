WITH RECURSIVE numbered AS (
    SELECT *, [load_id, linea] AS item FROM active_lines WHERE linea IS NOT NULL
), links AS (
    SELECT a.item, b.item AS other
    FROM numbered a JOIN numbered b USING (tit_tipo_id, tit_id, anio, mes, nov_tipo)
    UNION
    SELECT a.item, b.item
    FROM numbered a JOIN numbered b USING (ben_tipo_id, ben_id, nov_tipo, nov_fec_ini_periodo, nov_fec_fin_periodo)
), reached AS (
    SELECT item, other FROM links
    UNION
    SELECT links.item, reached.other FROM links JOIN reached ON links.other = reached.item
)
SELECT item[1] AS load_id, item[2] AS linea, min(other)[1] AS case_load_id, min(other)[2] AS case_linea,
    count(*) AS case_size
FROM reached
GROUP BY item
HAVING count(*) > 1
