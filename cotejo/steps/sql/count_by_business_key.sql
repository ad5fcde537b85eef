SELECT load_id, tit_tipo_id, tit_id, anio, mes, nov_tipo, count(*) AS line_count FROM typed_lines GROUP BY ALL
