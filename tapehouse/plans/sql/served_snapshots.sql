-- Every published entry as it reads at three times, but for the text of its value.
WITH published AS (SELECT TIMESTAMPTZ '2026-03-13 20:25:00+00' AS published_at), entries AS (
    SELECT 'price:latest:' || ticker AS cache_key, 'price' AS kind, 900 AS lifetime, close FROM $latest_bars
    UNION ALL BY NAME
    SELECT 'Options:' || ticker || ':snapshot' AS cache_key, 'chain' AS kind, 900 AS lifetime,
        count(DISTINCT (expiration, strike, option_type)) AS contracts
    FROM (SELECT * FROM $complete_quotes QUALIFY window_start = max(window_start) OVER (PARTITION BY ticker))
    GROUP BY ticker
    UNION ALL BY NAME
    SELECT 'market:stats:latest' AS cache_key, 'market' AS kind, 300 AS lifetime, count(*) AS tickers_collected
    FROM daily_bars WHERE date = (SELECT max(date) FROM daily_bars)
    UNION ALL BY NAME
    SELECT 'validation:' || dag_id || ':' || run_id AS cache_key, 'verdict' AS kind, 86400 AS lifetime,
        validation_timestamp, validation_success
    FROM quality_log, published WHERE cache_key IS NOT NULL AND validation_timestamp <= published_at
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cache_key ORDER BY validation_timestamp DESC, validation_success NULLS LAST)
)
SELECT cache_key, published_at + to_seconds(delay) AS read_at, kind,
    coalesce(validation_timestamp, published_at) + to_seconds(lifetime) AS expires_at, expires_at <= read_at AS expired,
    if(expired, NULL, e.close) AS close, if(expired, NULL, e.contracts) AS contracts,
    if(expired, NULL, e.tickers_collected) AS tickers_collected,
    if(expired, NULL, e.validation_success) AS validation_success
FROM entries e, published, (VALUES (0), (300), (900)) delays (delay)
