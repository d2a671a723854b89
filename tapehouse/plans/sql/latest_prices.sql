SELECT ticker, date, close AS price, volume, change_pct AS day_change_pct FROM $latest_bars
