WITH classified AS (
    SELECT *,
        CASE
            WHEN list_contains(broken, 'R11') THEN 'malformed'
            WHEN (ser_dpto || ser_ciudad) IS NULL THEN 'incomplete'
            WHEN nombre_ciudad IS NOT NULL THEN 'known'
            WHEN ser_dpto IN (SELECT ser_dpto FROM geo_codes) THEN 'unknown_city'
            ELSE 'unknown_department'
        END AS geo_status
    FROM judged_lines
    LEFT JOIN geo_codes USING (ser_dpto, ser_ciudad)
)
SELECT ser_dpto, ser_ciudad, geo_status, if(geo_status = 'known', nombre_ciudad, NULL) AS nombre_ciudad,
    count(*) AS line_count, count(*) FILTER (accepted) AS ok_lines
FROM classified
GROUP BY ALL
