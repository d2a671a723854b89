WITH trailing_year AS (
    SELECT b.ticker, date, close AS price, count(amount) AS dividend_count,
        coalesce(sum(amount::DOUBLE / (
            SELECT coalesce(product(split_ratio), 1) FROM stock_splits s
            WHERE s.ticker = b.ticker AND split_ratio > 0 AND s.ex_date > d.ex_date AND s.ex_date <= b.date
        )), 0) AS trailing_amount
    FROM $latest_bars b
    LEFT JOIN dividends d ON d.ticker = b.ticker AND amount > 0 AND ex_date BETWEEN date - 365 AND date
    GROUP BY 1, 2, 3
)
SELECT *, if(price > 0, 100 * trailing_amount / price, NULL) AS yield_pct FROM trailing_year
