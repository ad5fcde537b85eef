SELECT load_id, linea, ifnull(abs(mv_iva_pct), 0)::DECIMAL(7, 4) AS applied_rate,
    ifnull(-nov_descuento, 0) AS reduction, net_gap::DECIMAL(33, 6) AS net_gap
FROM audited_rows
