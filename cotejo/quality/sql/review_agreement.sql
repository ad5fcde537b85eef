SELECT rule_code, count(*) AS decisions, sum(rechazada)::BIGINT AS rejections, avg(rechazada) AS rejected_share
FROM (
    SELECT rechazada, unnest(if(accepted, ['OK'], broken)) AS rule_code
    FROM line_reviews
    JOIN (FROM judged_lines QUALIFY count(*) OVER (PARTITION BY load_id, linea) = 1) USING (load_id, linea)
    WHERE rechazada IN (0, 1)
)
GROUP BY ALL
