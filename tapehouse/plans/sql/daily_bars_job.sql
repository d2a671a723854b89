WITH arrivals AS (
    SELECT * FROM $well_formed_json_bars
    WHERE ticker IN (SELECT ticker FROM stock_universe WHERE is_active)
        AND isodow(timezone('America/New_York', run_at)) <= 5
        AND timezone('America/New_York', run_at)::DATE NOT IN $closed_days
), updates AS (SELECT *, payload_id AS delivery FROM $sound_batches)
SELECT * FROM $merged_bars
