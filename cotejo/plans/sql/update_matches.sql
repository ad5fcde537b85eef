SELECT load_id, linea, cod_usuario, mv_encontrado, mv_dias_laborados, mv_iva_pct, tipo_novedad_diaria,
    fecha_novedad, justificacion, ben_tipo_id_mv, ben_id_mv
FROM audited_rows
