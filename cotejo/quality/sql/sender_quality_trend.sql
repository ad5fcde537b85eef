WITH monthly AS (
    SELECT remitente_id, date_trunc('month', upload_day)::DATE AS upload_month,
        count(DISTINCT load_id) AS load_count, count(*) AS line_count, count(*) FILTER (NOT accepted) AS no_ok_lines
    FROM sent_lines
    GROUP BY ALL
)
SELECT *, no_ok_lines / line_count AS fail_rate,
    (
        SELECT sum(p.no_ok_lines) / sum(p.line_count)
        FROM monthly p
        WHERE p.remitente_id = m.remitente_id AND date_diff('month', p.upload_month, m.upload_month) BETWEEN 1 AND 6
    ) AS prior_fail_rate
FROM monthly m
