WITH pairs AS (
    SELECT ticker, date, lag(date) OVER by_date AS previous_date, lag(close) OVER by_date AS previous_close, close
    FROM daily_bars
    WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
), factors AS (
    SELECT p.*, coalesce(list((split_ratio * 1000000)::HUGEINT) FILTER (split_ratio > 0), []) AS ratios
    FROM pairs p LEFT JOIN stock_splits s ON s.ticker = p.ticker AND ex_date > previous_date AND ex_date <= date
    WHERE previous_close > 0
    GROUP BY ALL
), exact AS (
    SELECT *, list_reduce(ratios, lambda total, r: total * r, (close * 10000)::HUGEINT) AS after,
        list_reduce(ratios, lambda total, r: total * 1000000, (previous_close * 10000)::HUGEINT) AS before
    FROM factors
)
SELECT ticker, date, previous_date, previous_close, close,
    coalesce(list_product(list_transform(ratios, lambda r: r / 1e6)), 1) AS split_factor,
    100 * (after - before) / before AS change_pct
FROM exact
WHERE 2 * abs(after - before) > before
