-- The mean and deviation of the last 20 returns, where all of them exist.
SELECT ticker, date,
    CASE WHEN list_count(recent) = 20 THEN list_avg(recent) END AS mean_return,
    CASE WHEN list_count(recent) = 20 THEN list_stddev_samp(recent) END AS volatility
FROM (SELECT *, list(daily_return) OVER (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING) AS recent FROM $returns)
