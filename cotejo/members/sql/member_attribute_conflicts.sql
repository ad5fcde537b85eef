SELECT cod_usuario, anio, field_name, count(*) AS value_count,
    first(content ORDER BY lines DESC, content) AS majority_value,
    max(lines) AS majority_lines, (sum(lines) - max(lines))::BIGINT AS other_lines
FROM (
    SELECT cod_usuario, anio, field_name, content, count(*) AS lines
    FROM typed_lines
    UNPIVOT (content FOR field_name IN (tit_id, ben_id, nov_grupo_etario, ser_dpto))
    WHERE cod_usuario IS NOT NULL AND anio IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
HAVING value_count > 1
