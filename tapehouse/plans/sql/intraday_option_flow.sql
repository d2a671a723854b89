WITH polls AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, quoted_at) AS window_start FROM option_quotes
    WHERE ticker IS NOT NULL AND expiration IS NOT NULL AND strike IS NOT NULL AND option_type IN ('call', 'put')
        AND volume >= 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ticker, expiration, strike, option_type, window_start ORDER BY quoted_at DESC, quote_id DESC)
), trades AS (
    SELECT *, greatest(0, volume - coalesce(max(volume) OVER (
        PARTITION BY ticker, expiration, strike, option_type, timezone('America/New_York', quoted_at)::DATE
        ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS traded
    FROM polls
)
SELECT ticker, window_start, count(*) AS contracts, sum(if(option_type = 'call', traded, 0))::BIGINT AS call_volume,
    sum(if(option_type = 'put', traded, 0))::BIGINT AS put_volume, sum(traded * coalesce(last::DOUBLE, 0)) AS turnover
FROM trades GROUP BY ALL
