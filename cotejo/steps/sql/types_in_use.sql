SELECT nov_tipo, count(*) AS line_count, nov_tipo NOT IN ('AJE_POS', 'AJE_NEG', 'RET', 'AJE_INC') AS unlisted
FROM typed_lines
GROUP BY nov_tipo
