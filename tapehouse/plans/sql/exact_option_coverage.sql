-- The counts that the option coverage report estimates.
WITH quotes AS (
    SELECT timezone('UTC', quoted_at)::DATE AS date, ticker, (ticker, expiration, strike, option_type) AS option
    FROM option_quotes
    WHERE COLUMNS(['ticker', 'expiration', 'strike', 'option_type']) IS NOT NULL
)
SELECT date, count(*) AS quote_rows, count(DISTINCT ticker) AS tickers, count(DISTINCT option) AS contracts,
    (SELECT count(DISTINCT option) FROM quotes earlier WHERE earlier.date <= q.date) AS contracts_to_date
FROM quotes q
GROUP BY date
ORDER BY date
