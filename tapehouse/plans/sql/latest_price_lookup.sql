SELECT DISTINCT request_id, ticker, date, close, volume FROM price_requests JOIN $latest_bars USING (ticker)
