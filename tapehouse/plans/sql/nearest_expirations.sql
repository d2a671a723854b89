SELECT quote_id, ticker, expiration, strike, option_type, quoted_at, bid, ask, last, volume, open_interest,
    implied_volatility, dense_rank() OVER (PARTITION BY ticker, quoted_at ORDER BY expiration)::INT AS expiration_rank
FROM $tagged_quotes
WHERE ticker IS NOT NULL AND expiration IS NOT NULL
QUALIFY expiration_rank <= 3
