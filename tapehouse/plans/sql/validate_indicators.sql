WITH latest AS (SELECT run_at, indicator_code, max(date) AS latest_date FROM $series_observations GROUP BY ALL)
SELECT run_at, indicator_code, 'stale' AS warning, latest_date,
    (timezone('UTC', run_at)::DATE - latest_date)::INT AS age_days
FROM latest WHERE age_days > 90
UNION
SELECT run_at, indicator_code, 'missing', NULL, NULL
FROM (SELECT run_at, unnest(['DFF', 'T10Y2Y', 'UNRATE']) AS indicator_code FROM feed_payloads WHERE feed = 'series')
ANTI JOIN latest USING (run_at, indicator_code)
