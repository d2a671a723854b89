SELECT 'json' AS feed, payload_id, batch_id, run_at, ticker, date, open, high, low, close, volume FROM $json_bars
UNION ALL
SELECT 'csv', payload_id, batch_id, run_at, ticker, date, open, high, low, close, volume FROM $csv_bars
