WITH fields(field_name, header) AS (
    -- The columns of an adjustment file with their header texts, in file order, and the status.
    VALUES
        ('tit_tipo_id', 'Tipo de documento de identificación del titular'),
        ('tit_id', 'Número de documento de identificación del titular'),
        ('ben_tipo_id', 'Tipo de documento de identificación del Beneficiario'),
        ('ben_id', 'Número de documento de identificación del Beneficiario'),
        ('nov_grupo_etario', 'Grupo etario del Beneficiario'),
        ('nov_tipo', 'Tipo de Novedad'),
        ('nov_dias_cobrados', 'Días cobrados'),
        ('nov_valor_prima_dia', 'Valor de la prima diaria'),
        ('nov_valor_prorrateo', 'Valor de la Novedad'),
        ('nov_descuento', 'Descuento de Fidelidad'),
        ('nov_valor_con_dcto', 'Valor de la novedad con descuento'),
        ('nov_iva', 'Valor IVA'),
        ('nov_valor_neto', 'Valor Neto de la Novedad'),
        ('nov_fec_ini_periodo', 'Fecha inicio periodo de la novedad'),
        ('nov_fec_fin_periodo', 'Fecha fin periodo de la novedad'),
        ('nov_fec_ini_facturacion', 'Fecha inicio de periodo'),
        ('nov_fec_fin_facturacion', 'Fecha fin de periodo'),
        ('cod_usuario', 'Código de usuario'),
        ('ser_dpto', 'Código DANE Departamento'),
        ('ser_ciudad', 'Código DANE Ciudad'),
        ('estado', NULL)
), history AS (
    SELECT DISTINCT * FROM line_corrections WHERE accion IN ('U', 'D')
    UNION ALL BY NAME
    SELECT *, 'U' AS accion FROM load_fields SEMI JOIN line_corrections USING (load_id, linea)
    QUALIFY row_number() OVER (PARTITION BY load_id, linea ORDER BY valor DESC NULLS LAST, estado DESC NULLS LAST) = 1
), states AS (
    SELECT * EXCLUDE (valor), CASE
        WHEN accion = 'D' THEN NULL
        WHEN field_name = 'estado' THEN estado::VARCHAR
        ELSE nullif(trim(TRY_CAST(valor AS JSON) ->> ('$."' || header || '"'), ' '), '')
    END AS new_text
    FROM history, fields
)
SELECT correction_id, load_id, linea, accion, field_name,
    lag(new_text) OVER (PARTITION BY load_id, linea, field_name ORDER BY fecha_correccion NULLS FIRST, correction_id)
        AS old_text,
    new_text
FROM states
QUALIFY correction_id IS NOT NULL AND old_text IS DISTINCT FROM new_text
