SELECT * FROM load_fields WHERE coalesce(estado, 1) = 1
