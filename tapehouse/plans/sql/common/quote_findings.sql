-- Every option rule's finding for every polled batch.
SELECT batch_id, rule, if(rule = 'implied_volatility', 'warning', 'error') AS severity,
    violations, total, violations > 0 AS triggered, validated_at
FROM (
    UNPIVOT (
        SELECT batch_id, count(*) AS total, max(received_at) AS validated_at,
            count(*) FILTER (option_type NOT IN ('call', 'put')) AS option_type,
            count(*) FILTER (strike < 0.01) AS strike,
            count(*) FILTER (ask < bid) AS spread,
            count(*) FILTER (expiration < timezone('America/New_York', quoted_at)::DATE) AS expired,
            count(*) FILTER (implied_volatility NOT BETWEEN 0 AND 5 AND NOT isnan(implied_volatility))
                AS implied_volatility
        FROM option_quotes
        GROUP BY batch_id
    ) ON COLUMNS(* EXCLUDE (batch_id, total, validated_at)) INTO NAME rule VALUE violations
)
