SELECT ticker, date, expiration, count(*) AS contracts,
    coalesce(sum(volume) FILTER (option_type = 'call'), 0)::BIGINT AS call_volume,
    coalesce(sum(volume) FILTER (option_type = 'put'), 0)::BIGINT AS put_volume,
    coalesce(sum(open_interest), 0)::BIGINT AS open_interest, put_volume / nullif(call_volume, 0) AS put_call_ratio,
    avg(ask - bid) AS avg_spread,
    avg(implied_volatility) FILTER (implied_volatility BETWEEN 0 AND 5) AS avg_implied_volatility
FROM (
    SELECT * FROM $complete_quotes
    WHERE ask >= bid
    QUALIFY row_number() OVER (
        PARTITION BY ticker, expiration, strike, option_type, date ORDER BY quoted_at DESC, quote_id DESC) = 1
)
GROUP BY 1, 2, 3
