SELECT quote_id, ticker, quoted_at, date AS local_date, on_trading_day AS is_trading_day, in_hours AS is_market_open
FROM $tagged_quotes
