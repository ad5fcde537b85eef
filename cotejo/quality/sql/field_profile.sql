WITH commonest AS (
    SELECT field_name, cleaned AS top_value, count(*) AS top_count
    FROM read_cells
    WHERE cleaned IS NOT NULL
    GROUP BY field_name, cleaned
    QUALIFY row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, cleaned) = 1
)
SELECT field_name, count(*) AS line_count,
    count(*) - count(raw_text) AS missing_cells, count(raw_text) - count(cleaned) AS blank_cells,
    count(*) FILTER (cleaned <> raw_text) AS padded_cells, count(*) FILTER (unreadable) AS unreadable_cells,
    count(DISTINCT cleaned) AS distinct_values, max(length(cleaned))::INTEGER AS max_length,
    any_value(top_value) AS top_value, ifnull(any_value(top_count), 0) AS top_count
FROM read_cells
LEFT JOIN commonest USING (field_name)
GROUP BY field_name
