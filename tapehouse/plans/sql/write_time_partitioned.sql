SELECT table_name, period_start, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count,
    coalesce(sum(volume), 0)::BIGINT AS volume_sum
FROM (
    SELECT 'daily_bars' AS table_name, date_trunc('month', date)::DATE AS period_start, ticker, volume FROM daily_bars
    UNION ALL
    SELECT 'option_quotes', timezone('UTC', quoted_at)::DATE, ticker, volume FROM option_quotes
)
GROUP BY ALL
