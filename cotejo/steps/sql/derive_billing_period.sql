SELECT load_id, linea, nov_fec_ini_facturacion, anio, mes FROM typed_lines
