-- The 50 largest moves of the newest date.
SELECT ticker, date, close, change_pct, volume,
    row_number() OVER (ORDER BY abs(change_pct) DESC NULLS FIRST, ticker)::INT AS mover_rank
FROM $changes
WHERE date = (SELECT max(date) FROM daily_bars)
QUALIFY mover_rank <= 50
