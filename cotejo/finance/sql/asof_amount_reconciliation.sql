WITH dated AS (
    SELECT *, (fecha_novedad <= nov_fec_fin_periodo) IS TRUE AS in_force
    FROM audited_rows
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY in_force DESC, fecha_novedad DESC, mv_iva_pct DESC) = 1
), rated AS (
    SELECT * REPLACE (
        if(in_force, fecha_novedad, NULL) AS fecha_novedad, if(in_force, mv_iva_pct, NULL) AS mv_iva_pct,
        if(in_force, calc_nov_iva, 0) AS calc_nov_iva,
        if(in_force, calc_nov_valor_neto, calc_nov_valor_con_dcto) AS calc_nov_valor_neto
    )
    FROM dated
)
SELECT load_id, linea, cod_usuario, fecha_novedad, mv_iva_pct,
    TRY_CAST(COLUMNS('^calc_') AS DECIMAL(26, 2)), aud_arch_ok_9, aud_arch_ok_11,
    abs(calc_nov_iva - ifnull(nov_iva, 0)) <= 0.01 AS aud_arch_ok_12,
    abs(calc_nov_valor_neto - ifnull(nov_valor_neto, 0)) <= 0.01 AS aud_arch_ok_13
FROM rated
