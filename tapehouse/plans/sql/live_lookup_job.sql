WITH loaded AS $upserted_bars,
adjusted AS (WITH daily_bars AS (SELECT * FROM loaded) SELECT * FROM $adjusted_bars),
questions AS (SELECT DISTINCT ticker, timezone('America/New_York', ts)::DATE AS as_of FROM price_requests)
SELECT * FROM (
    SELECT ticker, as_of, date, open, high, low, close, volume
    FROM questions JOIN adjusted USING (ticker) WHERE date BETWEEN as_of - 30 AND as_of
)
FULL JOIN (
    SELECT ticker, as_of, ex_date AS date, amount AS dividend
    FROM questions JOIN dividends USING (ticker) WHERE ex_date >= as_of - 30
) USING (ticker, as_of, date)
