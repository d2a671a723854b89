SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC)::INT AS recency
FROM daily_bars QUALIFY recency <= 10
