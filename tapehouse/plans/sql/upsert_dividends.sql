SELECT ticker, ex_date, if(f.amount IS NULL, s.payment_date, NULL) AS payment_date,
    coalesce(f.amount, s.amount) AS amount,
    if(s.created_at IS NULL, 'USD', s.currency) AS currency, s.dividend_type,
    coalesce(s.created_at, f.first_run) AS created_at
FROM dividends s
FULL JOIN (
    SELECT ticker, ex_date, try_cast(given AS DECIMAL(12, 4)) AS amount, min(run_at) OVER same_key AS first_run
    FROM $recent_actions
    WHERE action_type = 'dividend' AND try_cast(given AS DOUBLE) > 0 AND amount IS NOT NULL
    WINDOW same_key AS (PARTITION BY ticker, ex_date)
    QUALIFY row_number() OVER (same_key ORDER BY run_at DESC, payload_id DESC, entry_time DESC) = 1
) f USING (ticker, ex_date)
