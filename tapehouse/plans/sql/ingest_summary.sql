SELECT p.batch_id, count(DISTINCT source_key) AS requested, count(DISTINCT ticker) AS succeeded,
    requested - succeeded AS failed, 100 * succeeded / requested AS success_rate,
    count(DISTINCT (ticker, date)) FILTER (date IS NOT NULL) AS bar_count, min(date) AS first_date,
    max(date) AS last_date
FROM feed_payloads p LEFT JOIN $well_formed_json_bars USING (payload_id)
WHERE feed = 'bars_json'
GROUP BY 1
