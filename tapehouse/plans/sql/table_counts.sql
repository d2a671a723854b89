SELECT 'daily_bars' AS table_name, count(*) AS records FROM daily_bars
UNION ALL SELECT 'dividends', count(*) FROM dividends
UNION ALL SELECT 'stock_splits', count(*) FROM stock_splits
UNION ALL SELECT 'option_quotes', count(*) FROM option_quotes
UNION ALL SELECT 'economic_indicators', count(*) FROM economic_indicators
