SELECT load_id, linea, problem
FROM (
    SELECT load_id, linea, valor, estado, unnest(broken) AS problem FROM judged_lines
    UNION
    SELECT load_id, linea, valor, estado, 'UNREADABLE' FROM candidate_lines WHERE NOT readable
)
WHERE problem <> 'R12'
