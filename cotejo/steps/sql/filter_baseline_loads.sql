SELECT DISTINCT load_id FROM loads WHERE load_id IS NOT NULL AND estado = 1 AND nombre_archivo = 'initial_base.csv'
