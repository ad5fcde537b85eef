SELECT *
FROM audit_all_loads
ORDER BY load_id, estado_validacion_manual DESC, mv_encontrado DESC, anio, mes, tit_tipo_id, tit_id, linea
