SELECT *, NULL::BIGINT AS correction_id FROM load_fields ANTI JOIN stream_line_corrections USING (load_id, linea)
UNION ALL
SELECT load_id, linea, valor, estado, correction_id FROM stream_line_corrections WHERE accion = 'U'
