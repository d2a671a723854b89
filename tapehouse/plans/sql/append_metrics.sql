SELECT date, metric_name, measured::VARCHAR::DECIMAL(38, 22)::DECIMAL(24, 4) AS metric_value, '{}' AS metadata,
    TIMESTAMPTZ '2026-03-13 20:25:00+00' AS created_at
FROM (
    UNPIVOT (SELECT date, COLUMNS(* EXCLUDE date)::DOUBLE FROM $daily_metrics)
    ON COLUMNS(* EXCLUDE date) INTO NAME metric_name VALUE measured
)
