WITH requests AS (
    SELECT DISTINCT request_id, start_date, end_date,
        coalesce(start_date, timezone('America/New_York', ts)::DATE) AS from_date
    FROM price_requests
), listed AS (SELECT coalesce(list(date ORDER BY date), []) AS days FROM market_calendar WHERE is_trading_day)
SELECT request_id, from_date,
    coalesce([day FOR day IN days IF day > from_date][1],
        [from_date + n FOR n IN [1, 2, 3] IF isodow(from_date + n) <= 5][1]) AS next_trading_day,
    [day FOR day IN days IF day BETWEEN start_date AND end_date] AS trading_dates, len(trading_dates)::INT AS day_count
FROM requests, listed
