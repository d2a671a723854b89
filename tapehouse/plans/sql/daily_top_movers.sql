SELECT date, ticker, close, change_pct, volume,
    row_number() OVER (PARTITION BY date ORDER BY abs(change_pct) DESC, ticker)::INT AS mover_rank
FROM $changes
WHERE open > 0
QUALIFY mover_rank <= 50
