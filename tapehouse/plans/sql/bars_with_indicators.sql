WITH known AS (
    SELECT b.date, b.created_at,
        arg_max(value, i.date) FILTER (indicator_code = 'DFF') AS dff,
        arg_max(value, i.date) FILTER (indicator_code = 'T10Y2Y') AS t10y2y,
        arg_max(value, i.date) FILTER (indicator_code = 'UNRATE') AS unrate,
        arg_max(value, i.date) FILTER (indicator_code = 'VIX') AS vix
    FROM (SELECT DISTINCT date, created_at FROM daily_bars) b
    JOIN economic_indicators i ON i.date <= b.date AND i.created_at <= b.created_at
    WHERE value IS NOT NULL AND indicator_code IN ('DFF', 'T10Y2Y', 'UNRATE', 'VIX')
    GROUP BY ALL
)
SELECT ticker, date, close, dff, t10y2y, unrate, vix FROM daily_bars LEFT JOIN known USING (date, created_at)
