SELECT tit_tipo_id, tit_id, count(*) AS lines_estimate, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM judged_lines
WHERE NOT accepted AND (tit_tipo_id || tit_id) IS NOT NULL
GROUP BY tit_tipo_id, tit_id
QUALIFY 1000 * lines_estimate >= 4 * total_lines
