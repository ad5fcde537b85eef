SELECT load_id, linea, cod_usuario, count(found) AS update_count,
    CASE
        WHEN NOT accepted THEN 'rules'
        WHEN count(found) = 0 THEN 'unmatched'
        WHEN min(largest_gap) > 0.01 THEN 'amounts'
        WHEN bool_or(largest_gap <= 0.01 AND aud_mv_ok_doc_ben) THEN 'pass'
        ELSE 'identity'
    END AS strict_status
FROM audited_rows
GROUP BY line_no, load_id, linea, cod_usuario, accepted
