SELECT ticker, expiration, strike, option_type, window_start, quoted_at, bid, ask, last, volume, open_interest,
    implied_volatility
FROM $complete_quotes
WHERE in_hours
QUALIFY row_number() OVER (
    PARTITION BY ticker, expiration, strike, option_type, window_start ORDER BY quoted_at DESC, quote_id DESC) = 1
