-- The dividend and split entries of the last year, values still as text.
SELECT payload_id, batch_id, run_at, source_key AS ticker, kind.key[:-2] AS action_type,
    try_cast(entry.key AS TIMESTAMPTZ) AS entry_time, timezone('UTC', entry_time)::DATE AS ex_date,
    nullif(entry.value::VARCHAR, 'null') AS given
FROM (SELECT * FROM $documents WHERE feed = 'actions'), json_each(doc) kind, json_each(kind.value) entry
WHERE kind.key IN ('dividends', 'splits') AND ex_date >= timezone('UTC', run_at)::DATE - 365
