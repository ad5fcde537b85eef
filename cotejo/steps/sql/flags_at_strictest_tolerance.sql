SELECT load_id, linea, tolerance_used,
    gross_gap <= tolerance_used AS aud_arch_ok_9, discounted_gap <= tolerance_used AS aud_arch_ok_11,
    tax_gap <= tolerance_used AS aud_arch_ok_12, net_gap <= tolerance_used AS aud_arch_ok_13
FROM (SELECT *, (SELECT ifnull(min(tolerance_used), 0.01) FROM run_parameters) AS tolerance_used FROM audited_rows)
