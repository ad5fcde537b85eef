-- The cleaned lines of active roster loads that name a user.
SELECT *
FROM (
    SELECT nullif(trim(doc ->> '$.CODIGO', ' '), '') AS cod_usuario,
        nullif(trim(doc ->> '$.COD_TIP_ID_BEN', ' '), '') AS ben_tipo_id_base,
        nullif(trim(doc ->> '$.ID_BEN', ' '), '') AS ben_id_base,
        load_id, linea
    FROM (SELECT *, TRY_CAST(valor AS JSON) AS doc FROM load_fields)
    WHERE load_id IN (SELECT load_id FROM loads WHERE estado = 1 AND nombre_archivo = 'initial_base.csv')
)
WHERE cod_usuario IS NOT NULL
