-- States the rules that are sound or that name a field which does not exist; other defects are not covered.
WITH documents AS (
    SELECT line_no, load_id::BIGINT AS load_id, linea::BIGINT AS linea, to_json(l) AS doc
    FROM (SELECT COLUMNS(* EXCLUDE (valor))::VARCHAR FROM candidate_lines WHERE readable) l
), facts AS (
    SELECT line_no, load_id, linea, rule_name, rule_kind, args,
        [doc ->> name FOR name IN field_names] AS vals, list_count(vals) = len(vals) AS complete
    FROM documents
    JOIN rule_catalog ON list_has_all(json_keys(doc), field_names) AND args IS NOT NULL
)
SELECT load_id, linea, rule_name
FROM facts
QUALIFY CASE rule_kind
    WHEN 'required' THEN NOT complete
    WHEN 'at_least' THEN NOT complete OR vals[1]::DECIMAL(18, 6) < args[1]::DECIMAL(18, 6)
    WHEN 'above' THEN NOT complete OR vals[1]::DECIMAL(18, 6) <= args[1]::DECIMAL(18, 6)
    WHEN 'ordered' THEN ifnull(
        TRY_CAST(vals[1] AS DECIMAL(18, 6)) > TRY_CAST(vals[2] AS DECIMAL(18, 6)), vals[1] > vals[2]
    )
    WHEN 'one_of' THEN NOT list_contains(args, vals[1])
    WHEN 'matches' THEN NOT regexp_full_match(vals[1], args[1])
    WHEN 'unique' THEN complete AND count(*) OVER (PARTITION BY rule_name, load_id, vals) > 1
END
