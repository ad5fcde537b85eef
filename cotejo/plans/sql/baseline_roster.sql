SELECT *
FROM roster_lines
QUALIFY 1 = row_number() OVER (
    PARTITION BY cod_usuario ORDER BY load_id DESC, linea DESC, ben_tipo_id_base DESC, ben_id_base DESC
)
