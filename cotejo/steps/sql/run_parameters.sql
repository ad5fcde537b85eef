SELECT request_id, p_load_id AS load_id, ifnull(tol_montos, 0.01) AS tolerance_used,
    ifnull(tol_dias, 0) AS day_tolerance
FROM audit_requests
