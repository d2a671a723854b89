SELECT indicator_code, date, s.indicator_name, if(f.run_at IS NULL, s.value, f.value) AS value,
    coalesce(s.created_at, f.first_run) AS created_at
FROM economic_indicators s
FULL JOIN (
    SELECT *, min(run_at) OVER (PARTITION BY indicator_code, date) AS first_run
    FROM ($series_observations UNION ALL $volatility_observations)
    QUALIFY row_number() OVER (PARTITION BY indicator_code, date ORDER BY run_at DESC, payload_id DESC) = 1
) f USING (indicator_code, date)
