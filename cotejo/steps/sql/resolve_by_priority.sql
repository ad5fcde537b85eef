SELECT load_id, linea, COLUMNS('_mv$'), COLUMNS('_base$'), ben_tipo_id, ben_id, COLUMNS('_cross$') FROM audited_rows
