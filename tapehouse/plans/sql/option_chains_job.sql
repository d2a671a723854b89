WITH typed AS (
    SELECT ticker, expiration, try_cast(q.strike AS DECIMAL(12, 4)) AS strike, option_type, quoted_at,
        try_cast(q.bid AS DECIMAL(12, 4)) AS bid, try_cast(q.ask AS DECIMAL(12, 4)) AS ask,
        try_cast(q.last AS DECIMAL(12, 4)) AS last, try_cast(q.volume AS INT) AS volume,
        try_cast(q.open_interest AS INT) AS open_interest,
        try_cast(try_cast(q.implied_volatility AS DECIMAL(38, 24)) AS DECIMAL(8, 6)) AS implied_volatility,
        list_count([q.last, q.volume, q.open_interest, q.implied_volatility]) AS given,
        batch_id, payload_id, listing_number, quote_number, local_time::DATE AS run_day
    FROM (SELECT *, timezone('America/New_York', quoted_at) AS local_time FROM $listed_quotes) q
    LEFT JOIN market_calendar c ON c.date = local_time::DATE
    WHERE isodow(local_time) <= 5 AND coalesce(is_trading_day, true)
        AND local_time BETWEEN run_day + TIME '09:30' AND run_day + to_minutes(coalesce(early_close, 960))
), admitted AS (
    SELECT * FROM typed
    QUALIFY bool_and(coalesce(
        length(ticker) <= 10 AND ask >= bid AND strike >= 0.01 AND expiration >= run_day
        AND given = list_count([last, volume, open_interest, implied_volatility]), false)) OVER (PARTITION BY batch_id)
)
SELECT ticker, expiration, strike, option_type, quoted_at, bid, ask, last, volume, open_interest, implied_volatility
FROM admitted
QUALIFY row_number() OVER (
    PARTITION BY ticker, expiration, strike, option_type, quoted_at
    ORDER BY payload_id DESC, listing_number DESC, quote_number DESC) = 1
