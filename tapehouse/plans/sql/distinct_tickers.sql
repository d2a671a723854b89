SELECT DISTINCT ticker FROM daily_bars ORDER BY ticker
