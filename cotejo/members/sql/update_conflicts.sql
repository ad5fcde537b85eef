SELECT *, line_count * (update_count - 1) AS extra_report_rows
FROM (
    SELECT cod_usuario, count(*) AS update_count, count(DISTINCT ifnull(abs(mv_iva_pct), 0)) AS rate_count,
        count(DISTINCT [ben_tipo_id_mv, ben_id_mv]) FILTER ((ben_tipo_id_mv || ben_id_mv) IS NOT NULL)
            AS document_count,
        (SELECT count(*) FROM typed_lines l WHERE l.cod_usuario = u.cod_usuario) AS line_count
    FROM named_updates u
    GROUP BY cod_usuario
)
WHERE update_count > 1
