SELECT load_id, linea, field_name, raw_text FROM read_cells WHERE regexp_full_match(raw_text, ' *')
