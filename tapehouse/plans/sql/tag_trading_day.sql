SELECT ticker, date, isodow(date) <= 5 AND coalesce(c.is_trading_day, true) AS is_trading_day, holiday_name
FROM daily_bars LEFT JOIN market_calendar c USING (date)
