SELECT * FROM attach_duplicate_count WHERE cnt_duplicados > 1
