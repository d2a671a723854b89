WITH days AS (
    SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT start_date, end_date FROM price_requests)
), ranges AS (
    SELECT start_date, end_date, list(date ORDER BY date) AS dates
    FROM days
    WHERE isodow(date) <= 5 AND date NOT IN $closed_days
    GROUP BY ALL
)
SELECT DISTINCT request_id, coalesce(dates, []) AS trading_dates, len(trading_dates)::INT AS day_count
FROM price_requests LEFT JOIN ranges USING (start_date, end_date)
