SELECT load_id, linea, nov_dias_cobrados < 0 AS days_negative, nov_valor_prima_dia <= 0 AS premium_not_positive,
    nov_fec_fin_periodo < nov_fec_ini_periodo AS period_swapped,
    nov_fec_fin_facturacion < nov_fec_ini_facturacion AS billing_swapped
FROM typed_lines
