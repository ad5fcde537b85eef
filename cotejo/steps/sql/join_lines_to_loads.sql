SELECT * FROM load_fields JOIN filter_baseline_loads USING (load_id)
