WITH versions AS (
    SELECT *, lag({'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume}) OVER (
        PARTITION BY ticker, date ORDER BY run_at NULLS FIRST, arrival_id) AS was
    FROM (SELECT DISTINCT * FROM bar_arrivals WHERE COLUMNS(*) IS NOT NULL UNION ALL BY NAME SELECT * FROM daily_bars)
)
SELECT arrival_id, ticker, date, run_at,
    list_where(['open', 'high', 'low', 'close', 'volume'],
        [was.open <> open, was.high <> high, was.low <> low, was.close <> close, was.volume <> volume]
    ) AS changed_columns,
    was.close AS old_close, close AS new_close, was.volume AS old_volume, volume AS new_volume,
    (timezone('America/New_York', run_at)::DATE - date)::INT AS days_late
FROM versions
WHERE was.open <> open OR was.high <> high OR was.low <> low OR was.close <> close OR was.volume <> volume
