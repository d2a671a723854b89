SELECT ticker, expiration, strike, option_type, quoted_at, bid, ask, last, volume, open_interest, implied_volatility,
    min(received_at) OVER same_key AS created_at
FROM $conformed_quotes
WHERE len(bad_columns) = 0 AND bid IS NOT NULL AND ask IS NOT NULL
WINDOW same_key AS (PARTITION BY ticker, expiration, strike, option_type, quoted_at)
QUALIFY row_number() OVER (same_key ORDER BY received_at DESC, quote_id DESC) = 1
