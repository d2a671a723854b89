SELECT ticker, date, open, high, low, close, volume,
    max(run_at) OVER (PARTITION BY ticker) + to_seconds(900) AS expires_at
FROM bar_arrivals
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC, run_at DESC, arrival_id DESC) = 1
