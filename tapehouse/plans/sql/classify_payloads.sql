SELECT payload_id, batch_id, source_key AS ticker,
    CASE
        WHEN payload_id IN (SELECT payload_id FROM $well_formed_json_bars) THEN 'ok'
        WHEN payload ILIKE '%thank you for using%' THEN 'throttled'
        WHEN list_contains(json_keys(doc), 'Error Message') THEN 'vendor_error'
        WHEN json_type(doc) = 'OBJECT' AND NOT list_contains(json_keys(doc), 'Time Series (Daily)') THEN 'bad_format'
        ELSE 'failed'
    END AS status
FROM $documents
WHERE feed = 'bars_json'
