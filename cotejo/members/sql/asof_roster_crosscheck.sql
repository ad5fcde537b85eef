SELECT l.load_id, l.linea, l.cod_usuario, r.load_id AS roster_load_id, ben_tipo_id_base, ben_id_base,
    CASE WHEN r.load_id IS NOT NULL THEN
        (ben_tipo_id_base IS NULL OR ben_tipo_id_base IS NOT DISTINCT FROM ben_tipo_id)
        AND (ben_id_base IS NULL OR ben_id_base IS NOT DISTINCT FROM ben_id)
    END AS document_ok
FROM judged_lines l
LEFT JOIN roster_lines r ON r.cod_usuario = l.cod_usuario AND r.load_id <= l.load_id
QUALIFY 1 = row_number() OVER (
    PARTITION BY line_no ORDER BY r.load_id DESC, r.linea DESC, ben_tipo_id_base DESC, ben_id_base DESC
)
