SELECT load_id, linea, field_name, raw_text, number AS typed_value FROM read_cells WHERE kind = 'number'
