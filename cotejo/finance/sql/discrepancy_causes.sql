SELECT * REPLACE (TRY_CAST(recomputed_amount AS DECIMAL(26, 2)) AS recomputed_amount) FROM explained_mismatches
