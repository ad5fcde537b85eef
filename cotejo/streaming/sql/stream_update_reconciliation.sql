SELECT load_id, linea, cod_usuario, mv_encontrado, mv_iva_pct,
    TRY_CAST(COLUMNS('^calc_') AS DECIMAL(26, 2)), COLUMNS('^aud_arch_')
FROM audited_rows
