-- The two-sided quotes of the three earliest expirations of each landed chain, numbers still as text.
SELECT * FROM (
    SELECT payload_id, batch_id, source_key AS ticker, expiration, run_at AS quoted_at,
        side.key[:-2] AS option_type, listing_number, q.key::INT AS quote_number,
        q.value ->> 'strike' AS strike, q.value ->> 'bid' AS bid, q.value ->> 'ask' AS ask,
        q.value ->> 'lastPrice' AS last, q.value ->> 'volume' AS volume,
        q.value ->> 'openInterest' AS open_interest, q.value ->> 'impliedVolatility' AS implied_volatility
    FROM (
        SELECT payload_id, batch_id, source_key, run_at, l.key::INT AS listing_number, l.value AS listing,
            try_cast(l.value ->> 'expiration' AS DATE) AS expiration
        FROM (SELECT * FROM $documents WHERE feed = 'option_chain' AND json_type(doc) = 'ARRAY'), json_each(doc) l
        WHERE expiration IS NOT NULL
        QUALIFY dense_rank() OVER (PARTITION BY payload_id ORDER BY expiration) <= 3
    ), json_each(listing) side, json_each(side.value) q
    WHERE side.key IN ('calls', 'puts')
)
WHERE bid IS NOT NULL AND ask IS NOT NULL
