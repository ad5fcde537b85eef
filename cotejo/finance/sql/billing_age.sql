SELECT remitente_id,
    CASE
        WHEN age IS NULL THEN 'unknown'
        WHEN age > 365 THEN 'over 365'
        ELSE 'up to ' || [days FOR days IN [0, 30, 90, 180, 365] IF age <= days][1]
    END AS age_in_days,
    count(*) AS line_count, ifnull(sum(nov_valor_neto), 0) AS declared_net, max(age)::INTEGER AS oldest_days
FROM (SELECT *, upload_day - nov_fec_fin_periodo AS age FROM sent_lines)
GROUP BY remitente_id, age_in_days
