WITH arrivals AS (SELECT * FROM bar_arrivals)
SELECT batch_id, * EXCLUDE (batch_id) FROM $sound_batches
