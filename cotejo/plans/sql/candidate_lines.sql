-- The candidates put together again from their cells, each under its own line_no.
SELECT *, year(nov_fec_ini_facturacion)::INTEGER AS anio, month(nov_fec_ini_facturacion)::INTEGER AS mes
FROM (
    SELECT line_no, load_id, linea, any_value(valor) AS valor, estado, NOT bool_or(unreadable) AS readable,
        max(cleaned) FILTER (field_name = 'tit_tipo_id') AS tit_tipo_id,
        max(cleaned) FILTER (field_name = 'tit_id') AS tit_id,
        max(cleaned) FILTER (field_name = 'ben_tipo_id') AS ben_tipo_id,
        max(cleaned) FILTER (field_name = 'ben_id') AS ben_id,
        max(cleaned) FILTER (field_name = 'nov_grupo_etario') AS nov_grupo_etario,
        max(cleaned) FILTER (field_name = 'nov_tipo') AS nov_tipo,
        max(number) FILTER (field_name = 'nov_dias_cobrados') AS nov_dias_cobrados,
        max(number) FILTER (field_name = 'nov_valor_prima_dia') AS nov_valor_prima_dia,
        max(number) FILTER (field_name = 'nov_valor_prorrateo') AS nov_valor_prorrateo,
        max(number) FILTER (field_name = 'nov_descuento') AS nov_descuento,
        max(number) FILTER (field_name = 'nov_valor_con_dcto') AS nov_valor_con_dcto,
        max(number) FILTER (field_name = 'nov_iva') AS nov_iva,
        max(number) FILTER (field_name = 'nov_valor_neto') AS nov_valor_neto,
        max(day) FILTER (field_name = 'nov_fec_ini_periodo') AS nov_fec_ini_periodo,
        max(day) FILTER (field_name = 'nov_fec_fin_periodo') AS nov_fec_fin_periodo,
        max(day) FILTER (field_name = 'nov_fec_ini_facturacion') AS nov_fec_ini_facturacion,
        max(day) FILTER (field_name = 'nov_fec_fin_facturacion') AS nov_fec_fin_facturacion,
        max(cleaned) FILTER (field_name = 'cod_usuario') AS cod_usuario,
        max(cleaned) FILTER (field_name = 'ser_dpto') AS ser_dpto,
        max(cleaned) FILTER (field_name = 'ser_ciudad') AS ser_ciudad
    FROM read_cells
    GROUP BY line_no, load_id, linea, estado
)
