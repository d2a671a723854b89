-- The closes of the volatility index feed.
SELECT payload_id, batch_id, run_at, source_key AS indicator_code,
    epoch_ms(try_cast(entry.key AS BIGINT))::DATE AS date,
    try_cast(entry.value::VARCHAR AS DECIMAL(18, 6)) AS value
FROM (SELECT * FROM $documents WHERE feed = 'volatility'), json_each(doc -> '/Close') entry
WHERE date IS NOT NULL
