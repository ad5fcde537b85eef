SELECT nullif(trim(codigo, ' '), '') AS cod_usuario,
    nullif(trim(cod_tip_id_ben, ' '), '') AS ben_tipo_id_mv, nullif(trim(id_ben, ' '), '') AS ben_id_mv,
    dias_laborados AS mv_dias_laborados, iva AS mv_iva_pct, tipo_novedad AS tipo_novedad_diaria,
    fecha_novedad, justificacion
FROM affiliate_updates
