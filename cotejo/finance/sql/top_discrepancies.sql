SELECT anio, mes,
    (row_number() OVER (PARTITION BY anio, mes ORDER BY net_gap DESC, load_id, linea, cod_usuario))::INTEGER
        AS gap_rank,
    load_id, linea, cod_usuario, net_gap
FROM (
    SELECT line_no, anio, mes, load_id, linea, cod_usuario, min(net_gap)::DECIMAL(38, 6) AS net_gap
    FROM audited_rows
    WHERE accepted
    GROUP BY ALL
)
WHERE net_gap > 0.01
QUALIFY gap_rank <= 20
