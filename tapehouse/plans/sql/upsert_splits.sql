SELECT ticker, ex_date, coalesce(f.ratio, s.split_ratio) AS split_ratio,
    coalesce(s.created_at, f.first_run) AS created_at
FROM stock_splits s
FULL JOIN (
    SELECT ticker, ex_date, try_cast(given AS DECIMAL(10, 6)) AS ratio, min(run_at) OVER same_key AS first_run
    FROM $recent_actions
    WHERE action_type = 'split' AND try_cast(given AS DOUBLE) > 0 AND ratio IS NOT NULL
    WINDOW same_key AS (PARTITION BY ticker, ex_date)
    QUALIFY row_number() OVER (same_key ORDER BY run_at DESC, payload_id DESC, entry_time DESC) = 1
) f USING (ticker, ex_date)
