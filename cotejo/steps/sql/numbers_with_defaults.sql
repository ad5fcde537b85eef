SELECT load_id, linea, coalesce(COLUMNS('^nov_(dias|valor|descuento|iva)'), 0) FROM typed_lines
