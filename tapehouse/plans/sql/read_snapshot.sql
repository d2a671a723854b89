SELECT ticker, 'price:latest:' || ticker AS cache_key, date, open, high, low, close, volume
FROM (SELECT DISTINCT ticker FROM stock_universe WHERE ticker IS NOT NULL) LEFT JOIN $latest_bars USING (ticker)
