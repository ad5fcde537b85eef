SELECT * FROM audit_all_loads
