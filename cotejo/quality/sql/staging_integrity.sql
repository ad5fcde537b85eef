WITH versions AS (
    SELECT DISTINCT * FROM load_fields
), numbers AS (
    SELECT load_id, count(*) > 1 AS conflicting,
        linea - lag(linea) OVER (PARTITION BY load_id ORDER BY linea) - 1 AS skipped
    FROM versions
    WHERE linea IS NOT NULL
    GROUP BY load_id, linea
)
SELECT load_id, count(listed) AS catalog_rows, count(unnumbered) AS staged_rows,
    count(*) FILTER (unnumbered) AS unnumbered_rows, count(unnumbered) - count(is_version) AS repeated_rows,
    count(*) FILTER (conflicting) AS conflicting_numbers,
    count(*) FILTER (skipped > 0) AS gap_count, ifnull(sum(skipped), 0)::BIGINT AS missing_numbers
FROM (
    SELECT load_id, true AS listed FROM loads
    UNION ALL BY NAME
    SELECT load_id, linea IS NULL AS unnumbered FROM load_fields
    UNION ALL BY NAME
    SELECT load_id, true AS is_version FROM versions
    UNION ALL BY NAME
    SELECT * FROM numbers
)
GROUP BY load_id
