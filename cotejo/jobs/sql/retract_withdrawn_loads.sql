WITH statuses AS (
    SELECT load_id, max(estado) AS status FROM loads WHERE estado IN (0, 1) GROUP BY ALL
), former AS (
    SELECT * FROM judged_lines JOIN statuses USING (load_id)
    WHERE accepted
    QUALIFY load_id = max(load_id) OVER (PARTITION BY tit_tipo_id, tit_id, anio, mes, nov_tipo)
)
SELECT tit_tipo_id, tit_id, anio, mes, nov_tipo, if(r.load_id IS NULL, 'removed', 'restored') AS change_kind,
    w.load_id AS withdrawn_load_id, w.linea AS withdrawn_linea, r.load_id AS restored_load_id, r.linea AS restored_linea,
    ifnull(r.nov_valor_neto, 0)::DECIMAL(38, 6) - ifnull(w.nov_valor_neto, 0) AS net_change
FROM former w
LEFT JOIN upsert_current_adjustments r USING (tit_tipo_id, tit_id, anio, mes, nov_tipo)
WHERE status = 0
