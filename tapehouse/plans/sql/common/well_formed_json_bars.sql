-- The bars of the JSON responses without a bad entry. A number too large for its column is null.
SELECT payload_id, batch_id, run_at, ticker, try_cast(day AS DATE) AS date,
    try_cast(open AS DECIMAL(12, 4)) AS open, try_cast(high AS DECIMAL(12, 4)) AS high,
    try_cast(low AS DECIMAL(12, 4)) AS low, try_cast(close AS DECIMAL(12, 4)) AS close,
    try_cast(volume AS BIGINT) AS volume
FROM $json_entries
QUALIFY bool_and(well_formed) OVER (PARTITION BY payload_id)
