-- Each distinct polled quote with its New York date and time, and whether the market was open.
SELECT q.*, isodow(q.date) <= 5 AND coalesce(c.is_trading_day, true) AS on_trading_day,
    on_trading_day AND local_time BETWEEN q.date + TIME '09:30' AND q.date + to_minutes(coalesce(early_close, 960))
        AS in_hours
FROM (
    SELECT DISTINCT * REPLACE (if(isnan(implied_volatility), NULL, implied_volatility) AS implied_volatility),
        timezone('America/New_York', quoted_at) AS local_time, local_time::DATE AS date,
        to_timestamp(floor(epoch(quoted_at) / 900) * 900) AS window_start
    FROM option_quotes
) q
LEFT JOIN market_calendar c ON c.date = q.date
