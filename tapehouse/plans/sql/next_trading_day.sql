WITH requests AS (
    SELECT DISTINCT request_id, coalesce(start_date, timezone('America/New_York', ts)::DATE) AS from_date
    FROM price_requests
), later AS (
    SELECT from_date, from_date + unnest(range(1, 8 + 3 * (SELECT count(*) FROM $closed_days)))::INT AS date
    FROM (SELECT DISTINCT from_date FROM requests)
)
SELECT * FROM requests JOIN (
    SELECT from_date, min(date) AS next_trading_day
    FROM later WHERE isodow(date) <= 5 AND date NOT IN $closed_days GROUP BY 1
) USING (from_date)
