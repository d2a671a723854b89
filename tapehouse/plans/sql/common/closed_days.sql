-- The dates that the calendar marks closed.
SELECT date FROM market_calendar WHERE NOT is_trading_day
