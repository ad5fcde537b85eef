WITH marked AS (
    SELECT load_id, linea, linea = min(linea) OVER (PARTITION BY load_id) AS is_header,
        if(is_header AND starts_with(texto, chr(65279)), texto[2:], texto) AS content
    FROM (SELECT DISTINCT * FROM upload_lines)
), separated AS (
    SELECT *, if(bool_or(is_header AND contains(content, ';')) OVER (PARTITION BY load_id), ';', ',') AS mark,
        '("(?:[^"]|"")*"|[^"' || mark || ']*)' || mark AS cell_pattern
    FROM marked
), split AS (
    SELECT load_id, linea, is_header, [
        if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(content || mark, cell_pattern, 1)
    ] AS cells
    FROM separated
    WHERE content <> '' AND regexp_full_match(content || mark, '(' || cell_pattern || ')+')
)
SELECT load_id, linea, json_key, arg_max(json_value, place) AS json_value
FROM (
    SELECT line.load_id, line.linea, unnest(head.cells) AS json_key, unnest(line.cells) AS json_value,
        unnest(range(len(line.cells))) AS place
    FROM split line
    JOIN split head ON head.is_header AND head.load_id = line.load_id AND len(head.cells) = len(line.cells)
)
GROUP BY ALL
