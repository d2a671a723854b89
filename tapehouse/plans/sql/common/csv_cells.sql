-- One row per field of each CSV price file, under its lower-case heading.
SELECT payload_id, batch_id, run_at, ticker, line_number, heading, field,
    CASE heading
        WHEN 'date' THEN regexp_matches(field, '^\d{4}-\d\d-\d\d') AND try_cast(field[:10] AS DATE) IS NOT NULL
        WHEN 'volume' THEN regexp_full_match(field, '[+-]?\d+')
        ELSE regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    END AS well_typed
FROM (
    SELECT *, unnest(string_split(lower(lines[1]), ',')) AS heading, unnest(string_split(line, ',')) AS field
    FROM (
        SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM (
            SELECT DISTINCT payload_id, batch_id, run_at, source_key AS ticker,
                regexp_split_to_array(payload, '\r\n|\r|\n') AS lines
            FROM feed_payloads WHERE feed = 'bars_csv'
        )
    )
)
