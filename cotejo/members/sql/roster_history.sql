WITH per_load AS (
    SELECT cod_usuario, load_id,
        first(document ORDER BY linea DESC, ben_tipo_id_base DESC, ben_id_base DESC) AS document,
        count(DISTINCT document) > 1 AS ambiguous
    FROM (SELECT *, [ben_tipo_id_base, ben_id_base] AS document FROM roster_lines)
    GROUP BY ALL
), starts AS (
    SELECT * FROM per_load
    QUALIFY document IS DISTINCT FROM lag(document) OVER (PARTITION BY cod_usuario ORDER BY load_id)
), versions AS (
    SELECT cod_usuario, load_id AS from_load_id,
        lead(load_id) OVER (PARTITION BY cod_usuario ORDER BY load_id) AS to_load_id,
        document[1] AS ben_tipo_id_base, document[2] AS ben_id_base
    FROM starts
)
SELECT v.*, count(*) AS load_count, bool_or(p.ambiguous) AS ambiguous
FROM versions v
JOIN per_load p
    ON p.cod_usuario = v.cod_usuario AND p.load_id >= from_load_id AND (p.load_id < to_load_id) IS NOT FALSE
GROUP BY ALL
