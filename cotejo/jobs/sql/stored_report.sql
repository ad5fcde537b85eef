-- The report rows of all loads as they are stored, with their amounts in full.
SELECT COLUMNS('^(tit_.*|ben_tipo_id|ben_id|nov_.*|cod_usuario|ser_.*)$'),
    load_id, linea, anio, mes, cnt_duplicados, COLUMNS('^calc_'), COLUMNS('^aud_arch_'),
    mv_encontrado, mv_dias_laborados, mv_iva_pct, tipo_novedad_diaria, fecha_novedad, justificacion,
    COLUMNS('_cross$'), aud_mv_ok_doc_ben, estado_validacion_manual
FROM audited_rows
