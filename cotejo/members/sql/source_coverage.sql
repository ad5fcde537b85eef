SELECT cod_usuario, ifnull(lines, 0) AS line_count, ifnull(updates, 0) AS update_count,
    load_id IS NOT NULL AS in_roster, ifnull(net, 0) AS declared_net,
    CASE
        WHEN lines IS NULL THEN 'not_billed'
        WHEN updates IS NOT NULL THEN if(in_roster, 'both', 'updates_only')
        ELSE if(in_roster, 'roster_only', 'unknown')
    END AS coverage
FROM (SELECT cod_usuario, count(*) AS lines, sum(nov_valor_neto) AS net FROM typed_lines GROUP BY ALL)
FULL JOIN (SELECT cod_usuario, count(*) AS updates FROM named_updates GROUP BY ALL) USING (cod_usuario)
FULL JOIN baseline_roster USING (cod_usuario)
WHERE cod_usuario IS NOT NULL
