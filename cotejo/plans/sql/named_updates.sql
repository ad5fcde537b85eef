-- The updates that name a user.
SELECT * FROM normalize_updates WHERE cod_usuario IS NOT NULL
