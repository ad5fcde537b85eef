SELECT load_id, linea, failed_rules AS reasons, valor FROM judged_lines WHERE NOT accepted
UNION ALL
SELECT load_id, linea, 'UNREADABLE', valor FROM candidate_lines WHERE NOT readable
