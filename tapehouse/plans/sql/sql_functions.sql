SELECT ticker, date, close, volume, 100 * (end_price - start_price)::DOUBLE / nullif(start_price, 0) AS return_pct
FROM (SELECT DISTINCT ticker FROM stock_universe WHERE ticker IS NOT NULL)
LEFT JOIN $latest_bars USING (ticker)
LEFT JOIN (
    SELECT ticker, arg_min(close, date) FILTER (date >= DATE '2025-01-01') AS start_price,
        arg_max(close, date) FILTER (date <= DATE '2025-12-31') AS end_price
    FROM $adjusted_bars
    GROUP BY ticker
) USING (ticker)
