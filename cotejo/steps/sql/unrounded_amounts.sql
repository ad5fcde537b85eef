SELECT load_id, linea, exact_gross::DECIMAL(37, 12) AS exact_gross,
    exact_discounted::DECIMAL(33, 6) AS exact_discounted, exact_tax::DECIMAL(36, 8) AS exact_tax
FROM audited_rows
