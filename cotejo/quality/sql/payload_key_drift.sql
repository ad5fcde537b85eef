WITH objects AS (
    SELECT load_id, list_distinct(json_keys(doc)) AS keys
    FROM (SELECT load_id, TRY_CAST(valor AS JSON) AS doc FROM load_fields WHERE load_id IS NOT NULL)
    WHERE json_type(doc) = 'OBJECT'
), sizes AS (
    SELECT load_id, count(*) AS object_rows FROM objects GROUP BY ALL
), seen AS (
    SELECT *, count(*) AS objects FROM (SELECT load_id, unnest(keys) AS json_key FROM objects) GROUP BY ALL
), expected AS (
    -- The header texts of a roster file and of an adjustment file.
    SELECT load_id, true AS is_expected, unnest(
        CASE WHEN load_id IN (SELECT load_id FROM loads WHERE nombre_archivo = 'initial_base.csv')
        THEN ['CODIGO', 'COD_TIP_ID_BEN', 'ID_BEN']
        ELSE [
            'Tipo de documento de identificación del titular',
            'Número de documento de identificación del titular',
            'Tipo de documento de identificación del Beneficiario',
            'Número de documento de identificación del Beneficiario',
            'Grupo etario del Beneficiario',
            'Tipo de Novedad',
            'Días cobrados',
            'Valor de la prima diaria',
            'Valor de la Novedad',
            'Descuento de Fidelidad',
            'Valor de la novedad con descuento',
            'Valor IVA',
            'Valor Neto de la Novedad',
            'Fecha inicio periodo de la novedad',
            'Fecha fin periodo de la novedad',
            'Fecha inicio de periodo',
            'Fecha fin de periodo',
            'Código de usuario',
            'Código DANE Departamento',
            'Código DANE Ciudad'
        ] END
    ) AS json_key
    FROM sizes
)
SELECT load_id, json_key,
    CASE WHEN is_expected IS NULL THEN 'unexpected' WHEN objects IS NULL THEN 'missing' ELSE 'partial' END AS finding,
    ifnull(objects, 0) AS rows_with_key, object_rows
FROM seen
FULL JOIN expected USING (load_id, json_key)
JOIN sizes USING (load_id)
WHERE (is_expected AND objects = object_rows) IS NOT TRUE
