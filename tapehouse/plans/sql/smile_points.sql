-- The strikes and volatilities through which the smiles are fitted.
SELECT ticker, date::TEXT AS date, expiration::TEXT AS expiration, strike::DOUBLE AS x, implied_volatility AS y
FROM $tagged_quotes
WHERE ticker IS NOT NULL AND expiration IS NOT NULL AND strike > 0 AND option_type IN ('call', 'put')
    AND implied_volatility BETWEEN 0 AND 5
