WITH observed AS (
    SELECT *
    FROM (
        SELECT make_date(anio, mes, 1) AS first_day, nov_tipo, nov_grupo_etario, ben_tipo_id, ser_dpto
        FROM typed_lines
        WHERE anio IS NOT NULL
    )
    UNPIVOT INCLUDE NULLS (category FOR field_name IN (nov_tipo, nov_grupo_etario, ben_tipo_id, ser_dpto))
), counts AS (
    SELECT first_day, field_name, category, count(*) FILTER (own) AS n, count(*) FILTER (NOT own) AS prior_n
    FROM (
        SELECT *, true AS own FROM observed
        UNION ALL
        SELECT * REPLACE ((first_day + INTERVAL 1 MONTH)::DATE AS first_day), false FROM observed
    )
    GROUP BY ALL
), shares AS (
    SELECT *, (n + 0.5) / sum(n + 0.5) OVER field AS p, (prior_n + 0.5) / sum(prior_n + 0.5) OVER field AS q
    FROM counts
    WINDOW field AS (PARTITION BY first_day, field_name)
)
SELECT year(first_day)::INTEGER AS anio, month(first_day)::INTEGER AS mes, field_name,
    sum(n)::BIGINT AS line_count, sum(prior_n)::BIGINT AS prior_line_count, count(*) AS category_count,
    sum((p - q) * ln(p / q)) AS psi
FROM shares
GROUP BY first_day, field_name
HAVING sum(n) > 0 AND sum(prior_n) > 0
