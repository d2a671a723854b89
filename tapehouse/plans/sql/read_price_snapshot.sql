WITH writes AS (SELECT DISTINCT * FROM bar_arrivals WHERE COLUMNS(*) IS NOT NULL),
seen AS (
    SELECT request_id, r.ticker, arg_max(arrival_id, (date, run_at, arrival_id)) AS arrival_id,
        CASE WHEN max(run_at) IS NULL THEN 'absent' WHEN max(run_at) + to_seconds(900) <= ts THEN 'expired'
            ELSE 'hit' END
            AS status
    FROM price_requests r LEFT JOIN writes w ON w.ticker = r.ticker AND run_at <= ts
    GROUP BY request_id, r.ticker, ts
)
SELECT request_id, s.ticker, status, date, open, high, low, close, volume
FROM seen s LEFT JOIN writes w ON w.arrival_id = if(status = 'hit', s.arrival_id, NULL)
