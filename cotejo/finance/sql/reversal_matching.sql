WITH turns AS (
    SELECT load_id, linea, cod_usuario, nov_fec_ini_periodo, nov_fec_fin_periodo, abs(nov_valor_neto) AS amount,
        nov_tipo,
        row_number() OVER (
            PARTITION BY cod_usuario, nov_fec_ini_periodo, nov_fec_fin_periodo, amount, nov_tipo ORDER BY load_id, linea
        ) AS turn
    FROM active_lines
    WHERE accepted AND cod_usuario IS NOT NULL AND nov_valor_neto IS NOT NULL
)
SELECT credit.* EXCLUDE (nov_tipo, turn), charge.load_id AS charge_load_id, charge.linea AS charge_linea
FROM (FROM turns WHERE nov_tipo = 'AJE_NEG') credit
LEFT JOIN (FROM turns WHERE nov_tipo = 'AJE_POS') charge
    USING (cod_usuario, nov_fec_ini_periodo, nov_fec_fin_periodo, amount, turn)
