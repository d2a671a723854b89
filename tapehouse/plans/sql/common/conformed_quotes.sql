-- Each distinct polled quote in the stored types, with the columns that the table would refuse.
SELECT quote_id, ticker, expiration, strike, option_type, quoted_at, bid, ask, last,
    try_cast(q.volume AS INT) AS volume, try_cast(q.open_interest AS INT) AS open_interest,
    stored_volatility AS implied_volatility, received_at,
    list_filter([
        if(expiration IS NULL, 'expiration', NULL),
        if(q.implied_volatility IS NOT NULL AND stored_volatility IS NULL, 'implied_volatility', NULL),
        if(q.open_interest NOT BETWEEN -2147483648 AND 2147483647, 'open_interest', NULL),
        if(option_type IN ('call', 'put'), NULL, 'option_type'),
        if(strike IS NULL, 'strike', NULL),
        if(length(ticker) <= 10, NULL, 'ticker'),
        if(q.volume NOT BETWEEN -2147483648 AND 2147483647, 'volume', NULL)
    ], lambda name: name IS NOT NULL) AS bad_columns
FROM (
    SELECT *, try_cast(try_cast(implied_volatility::VARCHAR AS DECIMAL(38, 24)) AS DECIMAL(8, 6)) AS stored_volatility
    FROM $tagged_quotes
) q
