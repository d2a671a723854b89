-- The bar table with every storable arrival merged in.
WITH updates AS (
    SELECT *, arrival_id AS delivery FROM bar_arrivals WHERE COLUMNS(*) IS NOT NULL AND length(ticker) <= 10
)
SELECT * FROM $merged_bars
