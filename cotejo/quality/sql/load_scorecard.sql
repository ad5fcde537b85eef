WITH per_line AS (
    SELECT line_no, load_id, accepted, max(mv_encontrado) = 1 AS matched,
        bool_or(largest_gap <= 0.01) AS amounts_ok, bool_or(aud_mv_ok_doc_ben) AS identity_ok
    FROM audited_rows
    GROUP BY ALL
), facts AS (
    SELECT load_id, true AS staged, estado <> 1 AS withdrawn FROM load_fields WHERE load_id IS NOT NULL
    UNION ALL BY NAME
    SELECT load_id, readable FROM candidate_lines
    UNION ALL BY NAME
    SELECT * FROM per_line
)
SELECT load_id, count(staged) AS staged_rows, count(*) FILTER (withdrawn) AS withdrawn_rows,
    staged_rows - withdrawn_rows - count(readable) AS skipped_rows,
    count(*) FILTER (NOT readable) AS unreadable_lines,
    count(*) FILTER (accepted) AS ok_lines, count(*) FILTER (NOT accepted) AS no_ok_lines,
    count(*) FILTER (NOT matched) AS unmatched_lines,
    count(*) FILTER (NOT amounts_ok) AS amount_mismatch_lines,
    count(*) FILTER (NOT identity_ok) AS identity_mismatch_lines,
    avg(accepted::INTEGER) AS ok_share
FROM facts
GROUP BY load_id
