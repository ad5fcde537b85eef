SELECT * FROM audit_all_loads WHERE load_id = 1
