-- The first wrong stage of every report row that has one, with its amount in full and its likely cause.
SELECT load_id, linea, mv_iva_pct, ['gross', 'discounted', 'tax', 'net'][stage] AS first_stage,
    [nov_valor_prorrateo, nov_valor_con_dcto, nov_iva, nov_valor_neto][stage] AS declared_amount,
    [calc_nov_valor_prorrateo, calc_nov_valor_con_dcto, calc_nov_iva, calc_nov_valor_neto][stage] AS recomputed_amount,
    CASE
        WHEN declared_amount IS NULL THEN 'missing'
        WHEN abs(declared_amount - recomputed_amount) <= 0.5 THEN 'rounding'
        WHEN abs(declared_amount + recomputed_amount) <= 0.01 THEN 'sign'
        WHEN stage = 2 AND abs(declared_amount - calc_nov_valor_prorrateo + ifnull(nov_descuento, 0)) <= 0.01
            THEN 'discount_sign'
        WHEN stage = 3 AND mv_iva_pct IS NULL THEN 'no_rate'
        WHEN stage = 3 AND abs(declared_amount - calc_nov_valor_prorrateo * abs(mv_iva_pct) * 0.01) <= 0.01
            THEN 'tax_on_gross'
        ELSE 'other'
    END AS cause
FROM (SELECT *, list_position(list_value(*COLUMNS('^aud_arch_')), false) AS stage FROM audited_rows)
WHERE stage > 0
