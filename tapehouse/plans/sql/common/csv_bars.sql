-- The sound lines of the CSV price files.
SELECT *, date >= (timezone('America/New_York', run_at)::DATE - INTERVAL 1 YEAR) AS is_recent
FROM (
    SELECT payload_id, batch_id, run_at, ticker, line_number,
        try_cast(any_value(field[:10]) FILTER (heading = 'date') AS DATE) AS date,
        try_cast(any_value(field) FILTER (heading = 'open') AS DECIMAL(12, 4)) AS open,
        try_cast(any_value(field) FILTER (heading = 'high') AS DECIMAL(12, 4)) AS high,
        try_cast(any_value(field) FILTER (heading = 'low') AS DECIMAL(12, 4)) AS low,
        try_cast(any_value(field) FILTER (heading = 'close') AS DECIMAL(12, 4)) AS close,
        try_cast(any_value(field) FILTER (heading = 'volume') AS BIGINT) AS volume
    FROM $csv_cells
    WHERE well_typed AND line_number > 1
    GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
