-- The distinct two-sided quotes of fully named calls and puts.
SELECT * FROM $tagged_quotes
WHERE COLUMNS(['ticker', 'expiration', 'strike', 'bid', 'ask']) IS NOT NULL AND option_type IN ('call', 'put')
