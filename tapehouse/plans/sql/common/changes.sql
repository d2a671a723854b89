-- Every bar with its open-to-close change in percent.
SELECT *, ((close - open) * 1000000::HUGEINT)::DOUBLE / nullif((open * 10000)::DOUBLE, 0) AS change_pct FROM daily_bars
