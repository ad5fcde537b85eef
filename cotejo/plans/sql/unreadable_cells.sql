SELECT load_id, linea, field_name, raw_text, kind AS expected_type FROM read_cells WHERE unreadable
