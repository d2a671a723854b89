SELECT payload_id, heading AS column_name, ticker, if(bad_values IS NULL, 'missing', 'wrong_type') AS problem,
    if(bad_values IS NULL, 'error', 'warning') AS severity, bad_values
FROM (
    SELECT DISTINCT payload_id, source_key AS ticker,
        unnest(['date', 'open', 'high', 'low', 'close', 'volume']) AS heading
    FROM feed_payloads WHERE feed = 'bars_csv'
)
LEFT JOIN (
    SELECT payload_id, heading, count(*) FILTER (line_number > 1 AND field <> '' AND NOT well_typed) AS bad_values
    FROM $csv_cells
    GROUP BY ALL
) USING (payload_id, heading)
WHERE bad_values IS DISTINCT FROM 0
