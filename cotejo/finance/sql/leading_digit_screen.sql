WITH senders AS (
    SELECT remitente_id, list(ltrim(nov_valor_neto::VARCHAR, '-0.')[1]::INTEGER) AS digits
    FROM sent_lines
    WHERE nov_valor_neto <> 0
    GROUP BY ALL
    HAVING count(*) >= 50
), excesses AS (
    SELECT *, len([x FOR x IN digits IF x = d]) / len(digits) - log10((d + 1) / d) AS excess
    FROM (SELECT *, unnest(range(1, 10)) AS d FROM senders)
)
SELECT remitente_id, len(digits) AS line_count, avg(abs(excess)) AS mean_deviation,
    arg_max(d, excess)::INTEGER AS overused_digit
FROM excesses
GROUP BY ALL
