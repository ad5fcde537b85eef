SELECT cod_usuario, ben_tipo_id_base, ben_id_base FROM baseline_roster
