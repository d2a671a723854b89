-- The bars adjusted by the exact fraction of their later splits, in whole-number arithmetic.
SELECT ticker, date,
    (prices[1] * 0.0001)::DECIMAL(18, 4) AS open, (prices[2] * 0.0001)::DECIMAL(18, 4) AS high,
    (prices[3] * 0.0001)::DECIMAL(18, 4) AS low, (prices[4] * 0.0001)::DECIMAL(18, 4) AS close,
    (sign(volume) * ((2 * abs(volume) * up + down) // (2 * down)))::BIGINT AS volume,
    len(ratios) > 0 AS adjusted_for_splits
FROM (
    SELECT *, list_transform([open, high, low, close],
        lambda price: (sign(price) * ((2 * (abs(price) * 10000)::HUGEINT * down + up) // (2 * up)))::BIGINT) AS prices
    FROM (
        SELECT *,
            list_reduce(ratios, lambda total, r: total * (r // gcd(r, 1000000)), 1::HUGEINT) AS up,
            list_reduce(ratios, lambda total, r: total * (1000000 // gcd(r, 1000000)), 1::HUGEINT) AS down
        FROM (
            SELECT b.*, coalesce(list((split_ratio * 1000000)::HUGEINT) FILTER (split_ratio > 0), []) AS ratios
            FROM daily_bars b LEFT JOIN stock_splits s ON s.ticker = b.ticker AND s.ex_date > b.date
            GROUP BY ALL
        )
    )
)
