WITH bars AS $adjusted_bars
SELECT request_id, r.ticker, s.date AS start_used, s.close AS start_price, e.date AS end_used, e.close AS end_price,
    100 * (e.close - s.close)::DOUBLE / nullif(s.close, 0) AS return_pct
FROM (SELECT DISTINCT * FROM price_requests) r
ASOF LEFT JOIN bars s ON s.ticker = r.ticker AND r.start_date <= s.date
ASOF LEFT JOIN bars e ON e.ticker = r.ticker AND r.end_date >= e.date
