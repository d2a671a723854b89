SELECT * FROM daily_bars
UNION ALL
SELECT ticker, date, open, high, low, close, volume, false, run_at, run_at
FROM $csv_bars ANTI JOIN daily_bars USING (ticker, date)
WHERE is_recent
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY run_at, payload_id, line_number) = 1
