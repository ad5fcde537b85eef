-- One row per candidate and field: the raw cell, its cleaned text and the number or day that it spells.
WITH cells AS (
    SELECT line_no, load_id, linea, valor, estado, field_name, raw_text,
        nullif(trim(raw_text, ' '), '') AS cleaned,
        CASE
            WHEN field_name LIKE 'nov_fec%' THEN 'date'
            WHEN regexp_matches(field_name, '^nov_(dias|valor|descuento|iva)') THEN 'number'
            ELSE 'text'
        END AS kind
    FROM (SELECT row_number() OVER () AS line_no, * FROM candidate_cells)
    UNPIVOT INCLUDE NULLS (raw_text FOR field_name IN (COLUMNS('^(tit|ben|nov|cod|ser)_')))
), spelled AS (
    SELECT *,
        CASE WHEN kind = 'number' AND regexp_full_match(cleaned, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(cleaned AS DECIMAL(18, 6))
        END AS number,
        CASE
            WHEN kind <> 'date' OR cleaned LIKE '0000%' THEN NULL
            WHEN regexp_full_match(cleaned, '\d{4}-\d\d?-\d\d?( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?|\d{4}/\d\d?/\d\d?')
                THEN TRY_CAST(split_part(cleaned, ' ', 1) AS DATE)
            WHEN regexp_full_match(cleaned, '\d{8}') THEN try_strptime(cleaned, '%Y%m%d')::DATE
        END AS day
    FROM cells
)
SELECT *, kind <> 'text' AND cleaned IS NOT NULL AND number IS NULL AND day IS NULL AS unreadable
FROM spelled
