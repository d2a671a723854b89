SELECT indicator_code, date, payload_id, run_at AS revised_at, lag(value) OVER history AS old_value, value AS new_value
FROM ($series_observations UNION ALL $volatility_observations UNION ALL BY NAME SELECT * FROM economic_indicators)
WINDOW history AS (PARTITION BY indicator_code, date ORDER BY run_at NULLS FIRST, payload_id)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
