-- The option chain snapshot, with one row per quote in place of its values.
SELECT 'Options:' || ticker || ':snapshot' AS cache_key, max(quoted_at) OVER chain AS quoted_at,
    count(*) OVER chain AS contracts, max(received_at) OVER chain + to_seconds(900) AS expires_at,
    expiration, strike, option_type, bid, ask, last, volume, open_interest, implied_volatility
FROM (
    SELECT * FROM $complete_quotes
    QUALIFY window_start = max(window_start) OVER (PARTITION BY ticker) AND 1 = row_number() OVER (
        PARTITION BY ticker, expiration, strike, option_type ORDER BY quoted_at DESC, quote_id DESC)
)
WINDOW chain AS (PARTITION BY ticker)
