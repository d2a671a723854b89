-- The adjusted close-to-close return of every bar.
SELECT ticker, date, close AS adjusted_close,
    (close * 10000)::DOUBLE / nullif((lag(close) OVER (PARTITION BY ticker ORDER BY date) * 10000)::DOUBLE, 0) - 1
        AS daily_return
FROM (SELECT ticker, date, close::DECIMAL(28, 4) AS close FROM $adjusted_bars)
