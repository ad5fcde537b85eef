-- Lists every day of every period, for the users and types that have several lines.
WITH periods AS (
    SELECT cod_usuario, nov_tipo, nov_fec_ini_periodo AS opens, nov_fec_fin_periodo AS closes
    FROM active_lines
    WHERE (cod_usuario || nov_tipo) IS NOT NULL AND opens <= closes
    QUALIFY count(*) OVER (PARTITION BY cod_usuario, nov_tipo) > 1
), doubled AS (
    SELECT cod_usuario, nov_tipo, day, count(*) AS lines,
        day - (row_number() OVER (PARTITION BY cod_usuario, nov_tipo ORDER BY day))::INTEGER AS run
    FROM (SELECT *, opens + unnest(range(closes - opens + 1))::INTEGER AS day FROM periods)
    GROUP BY cod_usuario, nov_tipo, day
    HAVING count(*) > 1
)
SELECT cod_usuario, nov_tipo, min(day) AS first_day, max(day) AS last_day, max(lines) AS peak_lines,
    sum(lines - 1)::BIGINT AS excess_days
FROM doubled
GROUP BY cod_usuario, nov_tipo, run
