SELECT payload_id, date, ticker, open, high, low, close, volume
FROM $csv_bars
WHERE is_recent
QUALIFY line_number = max(line_number) OVER (PARTITION BY payload_id, date)
