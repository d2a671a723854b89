SELECT dag_id, run_id, 'validation:' || dag_id || ':' || run_id AS cache_key,
    validation_timestamp + to_seconds(86400) AS expires_at,
    expires_at <= TIMESTAMPTZ '2026-03-13 20:25:00+00' AS expired,
    if(expired, NULL, q.validation_success) AS validation_success, if(expired, NULL, q.error_count) AS error_count,
    if(expired, NULL, q.warning_count) AS warning_count
FROM quality_log q
WHERE dag_id IS NOT NULL AND run_id IS NOT NULL AND validation_timestamp <= TIMESTAMPTZ '2026-03-13 20:25:00+00'
QUALIFY row_number() OVER (
    PARTITION BY dag_id, run_id
    ORDER BY validation_timestamp DESC, q.validation_success NULLS LAST, q.error_count DESC NULLS LAST,
        q.warning_count DESC NULLS LAST) = 1
