SELECT *, nov_dias_cobrados = period_days AS period_days_ok, nov_dias_cobrados = days_worked AS days_worked_ok
FROM (
    SELECT load_id, linea, cod_usuario, nov_dias_cobrados,
        nullif(greatest(any_value(nov_fec_fin_periodo - nov_fec_ini_periodo + 1), 0), 0)::INTEGER AS period_days,
        first(mv_dias_laborados ORDER BY fecha_novedad, mv_dias_laborados DESC) FILTER (
            mv_dias_laborados IS NOT NULL AND fecha_novedad BETWEEN nov_fec_ini_periodo AND nov_fec_fin_periodo
        ) AS days_worked
    FROM audited_rows
    GROUP BY line_no, load_id, linea, cod_usuario, nov_dias_cobrados
)
