WITH prices AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month, (arg_max(close, date) * 10000)::BIGINT AS price
    FROM $adjusted_bars WHERE close > 0 GROUP BY ALL
), holdings AS (
    SELECT (p.month + INTERVAL 1 MONTH)::DATE AS month_start, coalesce(held.price / p.price - 1, 0) AS holding_return,
        (5 * (row_number() OVER (PARTITION BY p.month ORDER BY p.price / earlier.price, p.ticker) - 1)
            // count(*) OVER (PARTITION BY p.month) + 1)::INT AS portfolio
    FROM prices p
    JOIN prices earlier ON earlier.ticker = p.ticker AND earlier.month = p.month - INTERVAL 6 MONTHS
    LEFT JOIN prices held ON held.ticker = p.ticker AND held.month = p.month + INTERVAL 1 MONTH
    WHERE month_start <= (SELECT max(date) FROM daily_bars)
)
SELECT month_start, portfolio, count(*) AS holdings, avg(holding_return) AS portfolio_return,
    product(1 + portfolio_return) OVER (PARTITION BY portfolio ORDER BY month_start) AS wealth
FROM holdings GROUP BY month_start, portfolio
