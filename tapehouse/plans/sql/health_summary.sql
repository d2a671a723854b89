WITH periods AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS end_date FROM metric_history
),
metrics AS (
    SELECT end_date, end_date - 7 AS start_date, 7 AS period_days,
        coalesce(avg(metric_value) FILTER (metric_name = 'collection_rate'), 0) AS avg_collection_rate,
        coalesce(avg(metric_value) FILTER (metric_name = 'validation_pass_rate'), 0) AS avg_validation_rate,
        coalesce(avg(metric_value) FILTER (metric_name = 'data_freshness_minutes'), 0) AS avg_freshness_minutes,
        coalesce(avg(metric_value) FILTER (metric_name = 'overall_health_score'), 0) AS avg_health_score,
        count(DISTINCT date) AS days_with_data, 100 * days_with_data / 7 AS reliability_pct
    FROM periods LEFT JOIN metric_history ON date BETWEEN end_date - 7 AND end_date
    GROUP BY 1
), validations AS (
    SELECT end_date, count(*) FILTER (NOT validation_success) AS failed_validations,
        count(DISTINCT dag_id) AS active_dags
    FROM periods LEFT JOIN quality_log ON timezone('UTC', validation_timestamp)::DATE BETWEEN end_date - 7 AND end_date
    GROUP BY 1
)
SELECT * FROM metrics JOIN validations USING (end_date)
