SELECT ticker, date_trunc('month', date)::DATE AS month_start, arg_min(open, date) AS open, max(high) AS high,
    min(low) AS low, arg_max(close, date) AS close, sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM $adjusted_bars
GROUP BY 1, 2
