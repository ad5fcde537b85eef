-- The judged lines of loads with a known sender and upload time.
SELECT *
FROM judged_lines
JOIN (
    SELECT load_id, min(remitente_id) AS remitente_id, min(fecha_carga)::DATE AS upload_day FROM loads GROUP BY ALL
) USING (load_id)
WHERE remitente_id IS NOT NULL AND upload_day IS NOT NULL
