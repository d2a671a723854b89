-- The entries of the daily series of each JSON price response without an error.
SELECT *,
    coalesce(
        regexp_full_match(day, '\d{4}-\d\d-\d\d') AND try_cast(day AS DATE) IS NOT NULL
        AND regexp_full_match(open || ' ' || high || ' ' || low || ' ' || close || ' ',
                              '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? ){4}')
        AND regexp_full_match(volume, '[+-]?\d+'),
        false) AS well_formed
FROM (
    SELECT payload_id, batch_id, run_at, source_key AS ticker, e.key AS day,
        e.value ->> '/1. open' AS open, e.value ->> '/2. high' AS high, e.value ->> '/3. low' AS low,
        e.value ->> '/4. close' AS close, e.value ->> '/5. volume' AS volume
    FROM $documents, json_each(doc -> '/Time Series (Daily)') e
    WHERE feed = 'bars_json' AND NOT list_contains(json_keys(doc), 'Error Message')
)
