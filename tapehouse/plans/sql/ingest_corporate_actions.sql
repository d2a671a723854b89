SELECT payload_id, ticker, action_type, ex_date, if(action_type = 'dividend', try_cast(given AS DOUBLE), 0) AS amount,
    if(action_type = 'split', try_cast(given AS DOUBLE), 0) AS split_ratio
FROM $recent_actions
