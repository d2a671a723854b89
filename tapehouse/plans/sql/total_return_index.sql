WITH pairs AS (
    SELECT ticker, date, close::DOUBLE AS close, lag(date) OVER by_date AS since, lag(close) OVER by_date AS previous
    FROM daily_bars
    WHERE close > 0
    WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
), steps AS (
    SELECT *,
        (SELECT coalesce(product(split_ratio), 1) FROM stock_splits s
         WHERE s.ticker = p.ticker AND split_ratio > 0 AND ex_date > since AND ex_date <= date) AS factor,
        (SELECT coalesce(sum(amount), 0) FROM dividends d
         WHERE d.ticker = p.ticker AND amount > 0 AND ex_date > since AND ex_date <= date) AS paid
    FROM pairs p
)
SELECT ticker, date, 100 * product(coalesce(factor * close / previous, 1)) OVER by_date AS price_index,
    100 * product(coalesce(factor * (close + paid) / previous, 1)) OVER by_date AS total_return_index
FROM steps
WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
