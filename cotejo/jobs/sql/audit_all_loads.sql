SELECT * REPLACE (
    TRY_CAST(calc_nov_valor_prorrateo AS DECIMAL(26, 2)) AS calc_nov_valor_prorrateo,
    TRY_CAST(calc_nov_valor_con_dcto AS DECIMAL(26, 2)) AS calc_nov_valor_con_dcto,
    TRY_CAST(calc_nov_iva AS DECIMAL(26, 2)) AS calc_nov_iva,
    TRY_CAST(calc_nov_valor_neto AS DECIMAL(26, 2)) AS calc_nov_valor_neto
)
FROM stored_report
