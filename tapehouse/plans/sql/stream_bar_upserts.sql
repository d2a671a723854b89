WITH arrivals AS (SELECT * FROM bar_arrivals),
updates AS (SELECT *, arrival_id AS delivery FROM $sound_batches)
SELECT * FROM $merged_bars
