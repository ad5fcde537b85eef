SELECT load_id, linea, (json_type(doc) = 'OBJECT') IS TRUE AS is_object,
    if(is_object, list_unique(json_keys(doc)), NULL)::INTEGER AS key_count
FROM (SELECT *, TRY_CAST(valor AS JSON) AS doc FROM load_fields)
