WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY load_id) AS size
    FROM (
        SELECT DISTINCT load_id,
            dense_rank() OVER (
                ORDER BY cod_usuario, nov_tipo, nov_fec_ini_periodo, nov_fec_fin_periodo, nov_valor_neto
            ) AS item
        FROM typed_lines
    )
    QUALIFY size >= 5
)
SELECT a.load_id AS load_id_a, b.load_id AS load_id_b, a.size AS items_a, b.size AS items_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM items a
JOIN items b ON a.item = b.item AND a.load_id < b.load_id
GROUP BY a.load_id, b.load_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
