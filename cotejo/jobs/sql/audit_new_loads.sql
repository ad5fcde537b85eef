-- The first run takes the loads up to the middle of the id range.
WITH sizes AS (SELECT load_id, count(*) AS staged_rows FROM load_fields WHERE load_id IS NOT NULL GROUP BY ALL)
SELECT *,
    (SELECT count(*) FROM audited_rows r WHERE r.load_id = sizes.load_id) AS report_rows,
    (SELECT count(*) FROM audited_rows r WHERE r.load_id = sizes.load_id AND accepted) AS ok_rows,
    (SELECT count(*) FROM candidate_lines c WHERE c.load_id = sizes.load_id AND NOT readable) AS quarantined_lines,
    if(2 * load_id::HUGEINT <= min(load_id::HUGEINT) OVER () + max(load_id) OVER (), 1, 2) AS run_number
FROM sizes
