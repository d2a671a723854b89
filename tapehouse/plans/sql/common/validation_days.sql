-- The validations logged on each UTC date.
SELECT timezone('UTC', validation_timestamp)::DATE AS date, count(*) AS validations,
    count(*) FILTER (validation_success) AS passed, 100 * passed / validations AS validation_pass_rate,
    1000 * passed >= 995 * validations AS sla_met, coalesce(sum(error_count), 0)::BIGINT AS total_errors,
    coalesce(sum(warning_count), 0)::BIGINT AS total_warnings
FROM quality_log
WHERE validation_timestamp IS NOT NULL
GROUP BY 1
