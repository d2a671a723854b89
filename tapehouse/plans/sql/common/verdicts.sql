-- The verdict on each batch of the enclosing statement's `findings`.
SELECT batch_id, validated_at, len(errors) = 0 AS success, errors, warnings,
    len(errors)::INT AS error_count, len(warnings)::INT AS warning_count, if(success, total, 0) AS rows_admitted
FROM (
    SELECT batch_id, validated_at, total,
        coalesce(list(rule ORDER BY rule) FILTER (triggered AND severity = 'error'), []) AS errors,
        coalesce(list(rule ORDER BY rule) FILTER (triggered AND severity = 'warning'), []) AS warnings
    FROM findings
    GROUP BY ALL
)
