SELECT load_id, linea, field_name, raw_text, ifnull(cleaned, '') AS trimmed_text
FROM read_cells
WHERE raw_text LIKE ' %' OR raw_text LIKE '% '
