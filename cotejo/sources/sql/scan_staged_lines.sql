SELECT * FROM load_fields
