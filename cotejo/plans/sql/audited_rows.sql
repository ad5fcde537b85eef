-- Every judged line with each update of its user, the roster document and everything derived from them.
SELECT *,
    (found IS NOT NULL)::INTEGER AS mv_encontrado,
    coalesce(ben_tipo_id_mv, ben_tipo_id_base, ben_tipo_id) AS ben_tipo_id_cross,
    coalesce(ben_id_mv, ben_id_base, ben_id) AS ben_id_cross,
    [ben_tipo_id, ben_id] IS NOT DISTINCT FROM [ben_tipo_id_cross, ben_id_cross] AS aud_mv_ok_doc_ben,
    ifnull(nov_dias_cobrados::DECIMAL(19, 6) * nov_valor_prima_dia, 0) AS exact_gross,
    round(exact_gross, 2)::DECIMAL(28, 2) AS calc_nov_valor_prorrateo,
    calc_nov_valor_prorrateo + ifnull(nov_descuento, 0) AS exact_discounted,
    round(exact_discounted, 2)::DECIMAL(28, 2) AS calc_nov_valor_con_dcto,
    ifnull(calc_nov_valor_con_dcto * abs(mv_iva_pct) * 0.01, 0) AS exact_tax,
    round(exact_tax, 2)::DECIMAL(28, 2) AS calc_nov_iva,
    (calc_nov_valor_con_dcto + calc_nov_iva)::DECIMAL(28, 2) AS calc_nov_valor_neto,
    abs(calc_nov_valor_prorrateo - ifnull(nov_valor_prorrateo, 0)) AS gross_gap,
    abs(calc_nov_valor_con_dcto - ifnull(nov_valor_con_dcto, 0)) AS discounted_gap,
    abs(calc_nov_iva - ifnull(nov_iva, 0)) AS tax_gap,
    abs(calc_nov_valor_neto - ifnull(nov_valor_neto, 0)) AS net_gap,
    greatest(gross_gap, discounted_gap, tax_gap, net_gap) AS largest_gap,
    gross_gap <= 0.01 AS aud_arch_ok_9, discounted_gap <= 0.01 AS aud_arch_ok_11,
    tax_gap <= 0.01 AS aud_arch_ok_12, net_gap <= 0.01 AS aud_arch_ok_13
FROM (SELECT * EXCLUDE (valor, estado) FROM judged_lines)
LEFT JOIN (SELECT *, true AS found FROM named_updates) USING (cod_usuario)
LEFT JOIN (SELECT * EXCLUDE (load_id, linea) FROM baseline_roster) USING (cod_usuario)
