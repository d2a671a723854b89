SELECT ticker, count(daily_return) AS return_count, avg(daily_return) AS mean_return,
    stddev_samp(daily_return) AS volatility, mean_return / nullif(volatility, 0) AS sharpe
FROM $returns
GROUP BY ticker
