-- The contracts that get sensitivities, with the spot and volatility that they are taken at.
SELECT date, ticker, expiration, strike, option_type, close AS spot, implied_volatility
FROM (SELECT *, timezone('America/New_York', quoted_at)::DATE AS date FROM option_quotes)
JOIN daily_bars USING (ticker, date)
WHERE option_type IN ('call', 'put') AND strike > 0 AND implied_volatility > 0 AND implied_volatility <= 5
    AND expiration > date AND close > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY date, ticker, expiration, strike, option_type ORDER BY quoted_at DESC, quote_id DESC)
