SELECT check_name, tol_montos, count(*) AS report_rows, count(*) FILTER (difference <= tol_montos) AS passing_rows,
    ifnull(sum(difference) FILTER (difference <= tol_montos), 0) AS passed_difference
FROM (
    SELECT unnest(['gross', 'discounted', 'tax', 'net', 'all']) AS check_name, tol_montos,
        unnest([gross_gap, discounted_gap, tax_gap, net_gap, largest_gap]) AS difference
    FROM (SELECT *, unnest([0, 0.01, 0.02, 0.1, 0.5, 1, 100]::DECIMAL(18, 6)[]) AS tol_montos FROM audited_rows)
)
GROUP BY ALL
