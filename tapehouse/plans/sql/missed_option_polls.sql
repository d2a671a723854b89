WITH quotes AS $tagged_quotes,
days AS (
    SELECT date,
        generate_series(date + TIME '09:30', date + to_minutes(coalesce(early_close, 960)), INTERVAL 15 MINUTE) AS due,
        unnest((SELECT list(DISTINCT ticker) FROM quotes WHERE ticker IS NOT NULL)) AS ticker
    FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM quotes)
    LEFT JOIN market_calendar USING (date)
    WHERE isodow(date) <= 5 AND coalesce(is_trading_day, true)
), seen AS (
    SELECT ticker, date, list(DISTINCT time_bucket(INTERVAL 15 MINUTE, local_time)) AS polls FROM quotes GROUP BY ALL
)
SELECT ticker, date, len(due)::INT AS polls_expected, coalesce(len(list_intersect(due, polls)), 0)::INT AS polls_seen,
    polls_expected - polls_seen AS polls_missed,
    if(polls_expected = 0, 0, 100 * polls_seen / polls_expected) AS collection_rate
FROM days LEFT JOIN seen USING (ticker, date)
