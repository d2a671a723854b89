-- The price snapshot, but for the text of its values.
SELECT 'price:latest:' || ticker AS cache_key, TIMESTAMPTZ '2026-03-13 20:40:00+00' AS expires_at,
    date, open, high, low, close, volume
FROM $latest_bars
