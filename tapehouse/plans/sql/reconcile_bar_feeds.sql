SELECT ticker, date, j.close AS json_close, c.close AS csv_close, j.volume AS json_volume, c.volume AS csv_volume,
    CASE
        WHEN c.close IS NULL THEN 'json_only'
        WHEN j.close IS NULL THEN 'csv_only'
        WHEN (j.open, j.high, j.low, j.close, j.volume) = (c.open, c.high, c.low, c.close, c.volume) THEN 'equal'
        ELSE 'different'
    END AS status
FROM (
    SELECT * FROM $json_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY run_at DESC, payload_id DESC) = 1
) j
FULL JOIN (
    SELECT * FROM $csv_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY run_at DESC, payload_id DESC, line_number DESC) = 1
) c USING (ticker, date)
