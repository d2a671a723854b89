SELECT *, mean_return / nullif(volatility, 0) AS sharpe FROM $rolling_returns
