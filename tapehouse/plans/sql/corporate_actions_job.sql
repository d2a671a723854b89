WITH fetched AS (
    SELECT ticker, ex_date, try_cast(given AS DECIMAL(10, 6)) AS split_ratio
    FROM $recent_actions
    WHERE action_type = 'split' AND try_cast(given AS DOUBLE) > 0 AND split_ratio IS NOT NULL
        AND batch_id IN (SELECT batch_id FROM $action_batches WHERE 2 * failed <= requested)
    QUALIFY row_number() OVER (PARTITION BY ticker, ex_date ORDER BY run_at DESC, payload_id DESC, entry_time DESC) = 1
), final_splits AS (
    SELECT ticker, ex_date, coalesce(f.split_ratio, s.split_ratio) AS split_ratio
    FROM stock_splits s FULL JOIN fetched f USING (ticker, ex_date)
)
SELECT * FROM (WITH stock_splits AS (SELECT * FROM final_splits) SELECT * FROM $adjusted_bars)
