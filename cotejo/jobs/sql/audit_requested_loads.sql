WITH served AS (
    SELECT request_id, p_load_id, ifnull(tol_montos, 0.01) AS tolerance_used, failed,
        count(r.load_id) AS reported,
        count(*) FILTER (accepted) AS ok,
        count(*) FILTER (largest_gap <= ifnull(tol_montos, 0.01)) AS reconciled
    FROM (SELECT *, p_load_id IN (SELECT load_id FROM unreadable_cells) AS failed FROM audit_requests)
    LEFT JOIN audited_rows r ON r.load_id = p_load_id
    GROUP BY ALL
)
SELECT request_id, p_load_id, tolerance_used,
    CASE WHEN failed THEN 'failed' WHEN reported = 0 THEN 'empty' ELSE 'done' END AS outcome,
    if(failed, NULL, reported) AS report_rows,
    if(failed, NULL, ok) AS ok_rows,
    if(failed, NULL, reconciled) AS reconciled_rows
FROM served
