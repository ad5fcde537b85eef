SELECT anio, mes, count(*) AS line_count FROM typed_lines GROUP BY ALL
