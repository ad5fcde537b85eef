-- Repairs can only change the outcome of R02 and of R10 to R12.
WITH mended AS (
    SELECT l.* REPLACE (
            translate(nov_tipo, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS nov_tipo,
            if(regexp_full_match(ser_dpto, '\d'), '0' || ser_dpto, ser_dpto) AS ser_dpto,
            if(regexp_full_match(ser_ciudad, '\d\d?'), right('00' || ser_ciudad, 3), ser_ciudad) AS ser_ciudad,
            ifnull(ben_tipo_id, ben_tipo_id_base) AS ben_tipo_id, ifnull(ben_id, ben_id_base) AS ben_id
        ),
        [l.nov_tipo, l.ser_dpto, l.ser_ciudad, l.ben_tipo_id, l.ben_id] AS original
    FROM judged_lines l
    LEFT JOIN baseline_roster USING (cod_usuario)
)
SELECT load_id, linea, nov_tipo, ser_dpto, ser_ciudad, ben_tipo_id, ben_id,
    [nov_tipo, ser_dpto, ser_ciudad, ben_tipo_id, ben_id] IS DISTINCT FROM original AS repaired,
    estado_validacion_manual AS verdict_before,
    if(
        list_has_all(['R02', 'R10', 'R11', 'R12'], broken)
            AND (ben_tipo_id || ben_id) IS NOT NULL
            AND nov_tipo IN ('AJE_POS', 'AJE_NEG', 'RET', 'AJE_INC')
            AND (regexp_full_match(ser_dpto, '[0-9]{2}') AND regexp_full_match(ser_ciudad, '[0-9]{3}')) IS NOT FALSE
            AND count(*) OVER (PARTITION BY load_id, tit_tipo_id, tit_id, anio, mes, nov_tipo) = 1,
        'OK', 'NO OK'
    ) AS verdict_after
FROM mended
QUALIFY repaired OR verdict_before <> verdict_after
