SELECT load_id, tit_tipo_id, tit_id, anio, mes, nov_tipo, cnt_duplicados,
    count(DISTINCT ben_id) AS beneficiary_count, min(linea) AS first_linea, max(linea) AS last_linea
FROM judged_lines
WHERE cnt_duplicados > 1
GROUP BY ALL
