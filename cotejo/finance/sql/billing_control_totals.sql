SELECT ['type', 'month', 'year', 'all'][1 + grouping(anio) + grouping(mes) + grouping(nov_tipo)] AS total_level,
    anio, mes, nov_tipo, count(*) AS line_count, count(*) FILTER (accepted) AS ok_lines,
    ifnull(sum(nov_valor_neto), 0) AS declared_net, ifnull(sum(nov_valor_neto) FILTER (accepted), 0) AS accepted_net,
    sum(low) AS recomputed_net_low, sum(high) AS recomputed_net_high
FROM (
    SELECT line_no, anio, mes, nov_tipo, accepted, nov_valor_neto,
        min(calc_nov_valor_neto) AS low, max(calc_nov_valor_neto) AS high
    FROM audited_rows
    GROUP BY ALL
)
GROUP BY ROLLUP (anio, mes, nov_tipo)
HAVING count(*) > 0
