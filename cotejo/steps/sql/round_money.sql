SELECT load_id, linea, round(COLUMNS('prorrateo|con_dcto|iva|neto'), 2)::DECIMAL(28, 2) FROM typed_lines
