-- Every price rule's finding for every arriving batch.
SELECT batch_id, rule,
    if(rule IN ('low_volume', 'duplicate_key', 'extreme_move', 'ticker_format'), 'warning', 'error') AS severity,
    violations, total, if(rule = 'low_volume', violations * 10 > total, violations > 0) AS triggered, validated_at
FROM (
    UNPIVOT (
        SELECT batch_id, count(*) AS total, max(run_at) AS validated_at,
            count(*) - count(ticker) AS null_ticker, count(*) - count(date) AS null_date,
            count(*) - count(open) AS null_open, count(*) - count(high) AS null_high,
            count(*) - count(low) AS null_low, count(*) - count(close) AS null_close,
            count(*) - count(volume) AS null_volume,
            count(*) FILTER (open NOT BETWEEN 0.01 AND 100000) AS range_open,
            count(*) FILTER (high NOT BETWEEN 0.01 AND 100000) AS range_high,
            count(*) FILTER (low NOT BETWEEN 0.01 AND 100000) AS range_low,
            count(*) FILTER (close NOT BETWEEN 0.01 AND 100000) AS range_close,
            count(*) FILTER (high < open) AS high_below_open, count(*) FILTER (high < close) AS high_below_close,
            count(*) FILTER (high < low) AS high_below_low, count(*) FILTER (low > open) AS low_above_open,
            count(*) FILTER (low > close) AS low_above_close, count(*) FILTER (volume < 0) AS negative_volume,
            count(*) FILTER (date > timezone('America/New_York', run_at)::DATE) AS future_date,
            count(*) FILTER (volume::HUGEINT * 100 < median_volume) AS low_volume,
            count(*) FILTER (occurrence = 2 AND ticker IS NOT NULL AND date IS NOT NULL) AS duplicate_key,
            count(*) FILTER (if(open = 0, close <> 0, open > 0 AND 2 * abs(close - open) > open)) AS extreme_move,
            count(*) FILTER (NOT regexp_full_match(ticker, '[A-Z]{1,5}')) AS ticker_format
        FROM (
            SELECT *, median(volume) OVER (PARTITION BY batch_id) AS median_volume,
                row_number() OVER (PARTITION BY batch_id, ticker, date) AS occurrence
            FROM bar_arrivals
        )
        GROUP BY batch_id
    ) ON COLUMNS(* EXCLUDE (batch_id, total, validated_at)) INTO NAME rule VALUE violations
)
