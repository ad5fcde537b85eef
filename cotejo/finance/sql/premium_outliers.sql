WITH centred AS (
    SELECT load_id, linea, nov_grupo_etario, anio, nov_valor_prima_dia,
        quantile_disc(nov_valor_prima_dia, 0.5) OVER peers AS median_premium
    FROM typed_lines
    WHERE nov_grupo_etario IS NOT NULL AND anio IS NOT NULL AND nov_valor_prima_dia > 0
    WINDOW peers AS (PARTITION BY nov_grupo_etario, anio)
    QUALIFY count(*) OVER peers >= 20
)
SELECT *,
    quantile_disc(abs(nov_valor_prima_dia - median_premium)::DECIMAL(18, 6), 0.5)
        OVER (PARTITION BY nov_grupo_etario, anio) AS median_deviation
FROM centred
QUALIFY abs(nov_valor_prima_dia - median_premium) > 6 * median_deviation::DECIMAL(19, 6)
