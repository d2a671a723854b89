SELECT ticker, date, close AS price, volume, change_pct AS day_change_pct,
    ticker IN (SELECT ticker FROM $movers) AS is_top_mover,
    EXISTS (SELECT 1 FROM stock_universe u WHERE u.ticker = b.ticker AND u.is_active) AS is_active
FROM $latest_bars b
