SELECT load_id, linea, field_name, raw_text, day AS typed_value FROM read_cells WHERE kind = 'date'
