-- The market statistics snapshot, but for the text of its value.
SELECT 'market:stats:latest' AS cache_key, TIMESTAMPTZ '2026-03-13 20:30:00+00' AS expires_at,
    date, tickers_collected, avg_volume, large_movers_count
FROM $daily_metrics
WHERE date = (SELECT max(date) FROM daily_bars)
