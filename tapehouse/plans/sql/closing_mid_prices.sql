-- The quotes from which implied volatility is solved: each live option's last sound one of the day.
SELECT date, ticker, expiration, strike, option_type, (bid + ask) / 2 AS mid, implied_volatility AS vendor_volatility
FROM $complete_quotes JOIN daily_bars USING (ticker, date)
WHERE strike > 0 AND bid BETWEEN 0 AND ask AND expiration > date AND close > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY date, ticker, expiration, strike, option_type ORDER BY quoted_at DESC, quote_id DESC)
