SELECT *, 100 * succeeded / requested AS success_rate, 100 * failed / requested AS failure_rate,
    failure_rate <= 50 AS passed
FROM $action_batches
