-- The bars of the JSON responses whose every number also fits its column.
SELECT * FROM $well_formed_json_bars
QUALIFY bool_and(open + high + low + close IS NOT NULL AND volume IS NOT NULL) OVER (PARTITION BY payload_id)
