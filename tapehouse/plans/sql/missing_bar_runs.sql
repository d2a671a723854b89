WITH starts AS (
    SELECT ticker, coalesce(min(date), (SELECT min(date) FROM daily_bars)) AS since
    FROM stock_universe LEFT JOIN daily_bars USING (ticker)
    WHERE is_active AND ticker IS NOT NULL
    GROUP BY 1
), expected AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS position
    FROM (
        SELECT ticker, unnest(generate_series(since, (SELECT max(date) FROM daily_bars), INTERVAL 1 DAY))::DATE AS date
        FROM starts
    )
    WHERE isodow(date) <= 5 AND date NOT IN $closed_days
)
SELECT ticker, min(date) AS first_missing, max(date) AS last_missing, count(*) AS missing_days
FROM (
    SELECT *, position - row_number() OVER (PARTITION BY ticker ORDER BY date) AS stretch
    FROM expected ANTI JOIN daily_bars USING (ticker, date)
)
GROUP BY ticker, stretch
