SELECT load_id, linea::VARCHAR AS line_text, trunc(nov_dias_cobrados)::BIGINT AS whole_days,
    if(regexp_full_match(ser_dpto, '\d{1,9}'), ser_dpto, NULL)::INTEGER AS ser_dpto_number,
    if(regexp_full_match(ser_ciudad, '\d{1,9}'), ser_ciudad, NULL)::INTEGER AS ser_ciudad_number
FROM typed_lines
