WITH records AS (
    SELECT step, timezone('America/New_York', run_at)::DATE AS run_date, name, date FROM (
        SELECT 0 AS step, run_at, ticker AS name, date
        FROM (SELECT DISTINCT * FROM bar_arrivals WHERE COLUMNS(*) IS NOT NULL AND length(ticker) <= 10)
        UNION ALL SELECT 1, run_at, ticker, date FROM $csv_bars WHERE is_recent
        UNION ALL SELECT 2, run_at, indicator_code, date FROM ($series_observations UNION ALL $volatility_observations)
    )
), runs AS (
    SELECT DISTINCT step, timezone('America/New_York', run_at)::DATE AS run_date FROM (
        SELECT 0 AS step, run_at FROM bar_arrivals
        UNION ALL SELECT 1, run_at FROM feed_payloads WHERE feed = 'bars_csv'
        UNION ALL SELECT 2, run_at FROM feed_payloads WHERE feed IN ('series', 'volatility')
    )
), held AS (
    SELECT * FROM records
    UNION ALL SELECT 0, '-infinity'::DATE, ticker, date FROM daily_bars
    UNION ALL SELECT 2, '-infinity'::DATE, indicator_code, date FROM economic_indicators
), sizes AS (
    SELECT r.step, r.run_date, count(*) FILTER ((h.run_date, h.step) = (r.run_date, r.step)) AS records,
        count(DISTINCT (name, date)) FILTER ((h.run_date, h.step) = (r.run_date, r.step)) AS keys,
        count(DISTINCT (name, date)) FILTER ((h.run_date, h.step) < (r.run_date, r.step)) AS rows_before,
        count(DISTINCT (name, date)) FILTER ((h.run_date, h.step) <= (r.run_date, r.step)) AS table_rows
    FROM runs r LEFT JOIN held h ON (h.step = 2) = (r.step = 2) GROUP BY ALL
)
SELECT ['upsert_bars', 'backfill_bars_job', 'economic_indicators_job'][step + 1] AS job, run_date, records,
    table_rows - rows_before AS keys_added, keys - keys_added AS keys_matched, table_rows
FROM sizes
