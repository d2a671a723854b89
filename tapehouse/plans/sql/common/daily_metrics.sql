-- The health metrics of every date of the price history.
WITH days AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM daily_bars),
bars AS (
    SELECT date, count(*) AS n, max(created_at) AS newest,
        100 * avg((open > 0 AND high > 0 AND low > 0 AND close > 0)::INT) AS price_validity_rate,
        100 * avg((high >= open AND high >= close AND high >= low)::INT) AS ohlc_logic_rate,
        100 * avg((volume >= 0)::INT) AS volume_validity_rate,
        avg(volume) FILTER (volume > 0) AS mean_volume, median(volume) FILTER (volume > 0) AS middle_volume,
        avg(abs(change_pct)) FILTER (open > 0) AS mean_change, max(abs(change_pct)) FILTER (open > 0) AS top_change,
        count(*) FILTER (open > 0 AND 20 * abs(close - open) > open) AS movers
    FROM $changes
    GROUP BY date
)
SELECT date, expected AS tickers_expected, coalesce(n, 0) AS tickers_collected,
    expected - tickers_collected AS tickers_missing,
    if(expected = 0, 0, 100 * tickers_collected / expected) AS collection_rate,
    price_validity_rate, ohlc_logic_rate, volume_validity_rate,
    (epoch_us(TIMESTAMPTZ '2026-03-13 20:25:00+00') - epoch_us(newest)) / 60e6 AS data_freshness_minutes,
    data_freshness_minutes < 15 AS sla_freshness_met,
    coalesce(mean_volume, 0) AS avg_volume, coalesce(middle_volume, 0) AS median_volume,
    coalesce(mean_change, 0) AS avg_price_change_pct, coalesce(top_change, 0) AS max_price_change_pct,
    coalesce(movers, 0) AS large_movers_count, validation_pass_rate, total_warnings AS total_validation_warnings,
    list_sum([collection_rate, validation_pass_rate, price_validity_rate, ohlc_logic_rate]) / 4 AS overall_health_score,
    list_sum([collection_rate >= 99, sla_met, sla_freshness_met]::INT[])::INT AS sla_checks_passed,
    3 AS sla_checks_total, 100 * sla_checks_passed / 3 AS sla_compliance_rate
FROM (SELECT *, (SELECT count(*) FROM stock_universe WHERE is_active) AS expected FROM days)
LEFT JOIN bars USING (date)
LEFT JOIN $validation_days USING (date)
