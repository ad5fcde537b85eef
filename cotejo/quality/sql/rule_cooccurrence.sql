WITH fired AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS lines
    FROM (SELECT line_no, unnest(broken) AS code FROM judged_lines)
)
SELECT a.code AS rule_a, b.code AS rule_b, a.lines AS lines_a, b.lines AS lines_b, count(*) AS lines_both,
    count(*) * (SELECT count(*) FROM judged_lines) / (a.lines * b.lines) AS lift
FROM fired a
JOIN fired b ON a.line_no = b.line_no AND a.code < b.code
GROUP BY a.code, b.code, a.lines, b.lines
