-- The readable candidates with their duplicate counts, the list of rules they break and their verdicts.
WITH counted AS (
    SELECT * EXCLUDE (readable),
        count(tit_tipo_id || tit_id || anio || nov_tipo)
            OVER (PARTITION BY load_id, tit_tipo_id, tit_id, anio, mes, nov_tipo) AS cnt_duplicados
    FROM candidate_lines
    WHERE readable
), checked AS (
    SELECT *, [
        (tit_tipo_id || tit_id) IS NOT NULL,
        (ben_tipo_id || ben_id) IS NOT NULL,
        (nov_grupo_etario || nov_tipo) IS NOT NULL,
        (nov_dias_cobrados >= 0) IS TRUE,
        (nov_valor_prima_dia > 0) IS TRUE,
        (nov_fec_fin_periodo - nov_fec_ini_periodo) IS NOT NULL,
        (nov_fec_fin_facturacion - nov_fec_ini_facturacion) IS NOT NULL,
        (nov_fec_ini_periodo <= nov_fec_fin_periodo) IS NOT FALSE,
        (nov_fec_ini_facturacion <= nov_fec_fin_facturacion) IS NOT FALSE,
        (nov_tipo IN ('AJE_POS', 'AJE_NEG', 'RET', 'AJE_INC')) IS NOT FALSE,
        (regexp_full_match(ser_dpto, '[0-9]{2}') AND regexp_full_match(ser_ciudad, '[0-9]{3}')) IS NOT FALSE,
        cnt_duplicados < 2
    ] AS kept
    FROM counted
)
SELECT * EXCLUDE (kept),
    [printf('R%02d', n) FOR n IN range(1, 13) IF NOT kept[n]] AS broken,
    coalesce(array_to_string(broken, ','), '') AS failed_rules,
    len(broken) = 0 AS accepted,
    if(accepted, 'OK', 'NO OK') AS estado_validacion_manual
FROM checked
