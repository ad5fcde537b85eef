-- The raw cells of the staged rows that are in force and are neither headers nor without a user code.
SELECT *
FROM (
    SELECT load_id, linea, valor, estado,
        -- The header texts of an adjustment file, in file order.
        doc ->> '$."Tipo de documento de identificación del titular"' AS tit_tipo_id,
        doc ->> '$."Número de documento de identificación del titular"' AS tit_id,
        doc ->> '$."Tipo de documento de identificación del Beneficiario"' AS ben_tipo_id,
        doc ->> '$."Número de documento de identificación del Beneficiario"' AS ben_id,
        doc ->> '$."Grupo etario del Beneficiario"' AS nov_grupo_etario,
        doc ->> '$."Tipo de Novedad"' AS nov_tipo,
        doc ->> '$."Días cobrados"' AS nov_dias_cobrados,
        doc ->> '$."Valor de la prima diaria"' AS nov_valor_prima_dia,
        doc ->> '$."Valor de la Novedad"' AS nov_valor_prorrateo,
        doc ->> '$."Descuento de Fidelidad"' AS nov_descuento,
        doc ->> '$."Valor de la novedad con descuento"' AS nov_valor_con_dcto,
        doc ->> '$."Valor IVA"' AS nov_iva,
        doc ->> '$."Valor Neto de la Novedad"' AS nov_valor_neto,
        doc ->> '$."Fecha inicio periodo de la novedad"' AS nov_fec_ini_periodo,
        doc ->> '$."Fecha fin periodo de la novedad"' AS nov_fec_fin_periodo,
        doc ->> '$."Fecha inicio de periodo"' AS nov_fec_ini_facturacion,
        doc ->> '$."Fecha fin de periodo"' AS nov_fec_fin_facturacion,
        doc ->> '$."Código de usuario"' AS cod_usuario,
        doc ->> '$."Código DANE Departamento"' AS ser_dpto,
        doc ->> '$."Código DANE Ciudad"' AS ser_ciudad
    FROM (SELECT *, TRY_CAST(valor AS JSON) AS doc FROM load_fields)
    WHERE load_id IS NOT NULL AND coalesce(estado, 1) = 1
)
WHERE cod_usuario <> 'Código de usuario'
