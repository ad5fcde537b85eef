WITH RECURSIVE observed AS (
    SELECT *
    FROM (
        SELECT cod_usuario, [ben_tipo_id, ben_id] AS document FROM typed_lines
        UNION
        SELECT cod_usuario, [ben_tipo_id_mv, ben_id_mv] FROM named_updates
        UNION
        SELECT cod_usuario, [ben_tipo_id_base, ben_id_base] FROM roster_lines
    )
    WHERE cod_usuario IS NOT NULL AND list_count(document) = 2
), links AS (
    SELECT DISTINCT a.cod_usuario, b.cod_usuario AS other FROM observed a JOIN observed b USING (document)
), lower_codes AS (
    SELECT cod_usuario, cod_usuario AS code FROM observed
    UNION
    SELECT links.cod_usuario, code
    FROM links JOIN lower_codes ON links.other = lower_codes.cod_usuario AND code < links.cod_usuario
)
SELECT DISTINCT cod_usuario, cluster_code,
    count(DISTINCT cod_usuario) OVER (PARTITION BY cluster_code) AS code_count,
    count(DISTINCT document) OVER (PARTITION BY cluster_code) AS document_count
FROM observed
JOIN (SELECT cod_usuario, min(code) AS cluster_code FROM lower_codes GROUP BY ALL) USING (cod_usuario)
