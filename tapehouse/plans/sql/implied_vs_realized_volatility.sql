SELECT ticker, date, expiration, strike, implied_volatility, volatility * sqrt(252) AS realized_volatility
FROM $tagged_quotes JOIN daily_bars USING (ticker, date) JOIN $rolling_returns USING (ticker, date)
WHERE option_type = 'call' AND strike > 0 AND implied_volatility BETWEEN 0 AND 5 AND expiration > date
QUALIFY row_number() OVER (
    PARTITION BY ticker, date ORDER BY expiration, abs(strike - close), strike, quoted_at DESC, quote_id DESC) = 1
