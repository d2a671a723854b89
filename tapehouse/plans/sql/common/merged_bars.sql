-- The stored bars with the enclosing statement's `updates` merged in.
SELECT ticker, date, coalesce(u.open, b.open) AS open, coalesce(u.high, b.high) AS high, coalesce(u.low, b.low) AS low,
    coalesce(u.close, b.close) AS close, coalesce(u.volume, b.volume) AS volume,
    if(b.created_at IS NULL, false, b.adjusted_for_splits) AS adjusted_for_splits,
    coalesce(b.created_at, u.first_run) AS created_at, coalesce(u.run_at, b.updated_at) AS updated_at
FROM daily_bars b
FULL JOIN (
    SELECT *, min(run_at) OVER (PARTITION BY ticker, date) AS first_run FROM updates
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY run_at DESC, delivery DESC) = 1
) u USING (ticker, date)
