WITH population AS (
    SELECT load_id, linea, abs(nov_valor_neto) AS amount,
        sum(amount) OVER (ORDER BY load_id, linea, amount ROWS UNBOUNDED PRECEDING) AS running_amount,
        sum(amount) OVER () AS whole
    FROM judged_lines
    WHERE accepted AND nov_valor_neto <> 0
)
SELECT k::INTEGER AS draw_number, load_id, linea, amount, running_amount
FROM range(1, 201) draws(k)
JOIN population ON running_amount * 400 >= whole * (2 * k - 1)::INTEGER
QUALIFY running_amount = min(running_amount) OVER (PARTITION BY k)
