SELECT request_id, load_fields.* FROM audit_requests JOIN load_fields ON load_id = p_load_id
