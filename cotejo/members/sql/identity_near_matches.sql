-- DuckDB's distance counts bytes, so it only narrows the pairs; the test on characters follows.
SELECT typed AS ben_id, known AS ben_id_base, len(billed) AS line_count, len(listed) AS roster_users,
    list_has_any(billed, listed) AS same_user
FROM (
    SELECT ben_id AS typed, list(l.cod_usuario) AS billed
    FROM typed_lines l ANTI JOIN baseline_roster ON ben_id = ben_id_base
    GROUP BY ALL
)
JOIN (SELECT ben_id_base AS known, list(cod_usuario) AS listed FROM baseline_roster GROUP BY ALL)
    ON levenshtein(typed, known) <= if(strlen(typed || known) = length(typed || known), 2, 8)
WHERE list_bool_or([
    left(typed, n - 1) = left(known, n - 1) AND (
        typed[n + 1:] IN (known[n:], known[n + 1:])
        OR typed[n:] IN (known[n + 1:], known[n + 1] || known[n] || known[n + 2:])
    )
    FOR n IN range(1, length(typed) + 2)
])
