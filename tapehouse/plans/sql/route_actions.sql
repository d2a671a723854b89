SELECT payload_id, ticker, action_type, ex_date,
    if(action_type = 'dividend', try_cast(given AS DECIMAL(12, 4)), NULL) AS amount,
    if(action_type = 'split', try_cast(given AS DECIMAL(10, 6)), NULL) AS split_ratio
FROM $recent_actions
WHERE try_cast(given AS DOUBLE) > 0 AND coalesce(amount, split_ratio) IS NOT NULL
