SELECT payload_id, ticker, expiration, try_cast(strike AS DECIMAL(12, 4)) AS strike, option_type, quoted_at,
    try_cast(bid AS DECIMAL(12, 4)) AS bid, try_cast(ask AS DECIMAL(12, 4)) AS ask,
    try_cast(last AS DECIMAL(12, 4)) AS last, try_cast(volume AS BIGINT) AS volume,
    try_cast(open_interest AS BIGINT) AS open_interest, try_cast(implied_volatility AS DOUBLE) AS implied_volatility
FROM $listed_quotes
