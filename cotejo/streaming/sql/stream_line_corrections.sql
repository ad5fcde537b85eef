SELECT load_id, linea, correction_id, accion, valor, estado,
    count(*) OVER (PARTITION BY load_id, linea) AS correction_count
FROM (SELECT DISTINCT * FROM line_corrections WHERE accion IN ('U', 'D'))
QUALIFY row_number() OVER (PARTITION BY load_id, linea ORDER BY fecha_correccion DESC, correction_id DESC) = 1
