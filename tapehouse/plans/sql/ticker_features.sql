-- The features by which tickers are clustered.
SELECT ticker, stddev_samp((close - open) / open) AS volatility, avg(ln(volume)) AS log_volume,
    avg(ln(close)) AS log_price
FROM daily_bars
WHERE open > 0 AND close > 0 AND volume > 0
GROUP BY ticker
HAVING count(*) >= 20
