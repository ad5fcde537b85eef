SELECT ser_dpto, ser_ciudad, count(*) AS line_count,
    NOT regexp_full_match(ser_dpto, '[0-9]{2}') AS ser_dpto_malformed,
    NOT regexp_full_match(ser_ciudad, '[0-9]{3}') AS ser_ciudad_malformed
FROM typed_lines
GROUP BY ser_dpto, ser_ciudad
