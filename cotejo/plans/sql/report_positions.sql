SELECT load_id,
    row_number() OVER (
        PARTITION BY load_id ORDER BY accepted DESC, mv_encontrado DESC, anio, mes, tit_tipo_id, tit_id, linea
    ) AS report_position,
    estado_validacion_manual, mv_encontrado, anio, mes, tit_tipo_id, tit_id, linea
FROM audited_rows
