SELECT min(date) AS earliest_date, max(date) AS latest_date, count(DISTINCT ticker) AS num_tickers FROM daily_bars
