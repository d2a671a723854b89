SELECT date, avg(volume) AS avg_volume, median(volume) AS median_volume, min(volume) AS min_volume,
    max(volume) AS max_volume
FROM daily_bars
WHERE volume > 0
GROUP BY date
