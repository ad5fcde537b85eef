SELECT load_id, rule_code,
    count(*) FILTER (list_contains(broken, rule_code)) AS failing_lines,
    count(*) FILTER (broken[1] = rule_code) AS first_failing_lines,
    count(*) FILTER (broken = [rule_code]) AS only_failing_lines,
    ifnull(sum(nov_valor_neto) FILTER (list_contains(broken, rule_code)), 0) AS declared_net
FROM (SELECT *, unnest([printf('R%02d', n) FOR n IN range(1, 13)]) AS rule_code FROM judged_lines)
GROUP BY ALL
