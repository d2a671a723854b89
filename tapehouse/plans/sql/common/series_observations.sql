-- The validly dated entries of the economic series feed.
SELECT payload_id, batch_id, run_at, code.key AS indicator_code, try_cast(entry.key AS DATE) AS date,
    try_cast(entry.value::VARCHAR AS DECIMAL(18, 6)) AS value
FROM (SELECT * FROM $documents WHERE feed = 'series'), json_each(doc) code, json_each(code.value) entry
WHERE regexp_full_match(entry.key, '\d{4}-\d\d-\d\d') AND date IS NOT NULL
