WITH amounts AS (
    SELECT 'declared_net' AS measure_name, nov_tipo, nov_valor_neto::DECIMAL(38, 6) AS amount
    FROM typed_lines
    WHERE nov_valor_neto IS NOT NULL
    UNION ALL
    SELECT 'net_error', nov_tipo, net_gap FROM audited_rows WHERE NOT aud_arch_ok_13
), sorted AS (
    SELECT measure_name, if(nov_tipo IN ('AJE_POS', 'AJE_NEG', 'RET', 'AJE_INC'), nov_tipo, 'OTHER') AS kind,
        list(amount ORDER BY amount) AS ascending
    FROM amounts
    GROUP BY ALL
)
SELECT measure_name, kind AS nov_tipo, percent_point, len(ascending) AS value_count,
    ascending[(percent_point * len(ascending) + 99) // 100] AS estimate
FROM (SELECT *, unnest([1, 25, 50, 75, 95, 99]) AS percent_point FROM sorted)
