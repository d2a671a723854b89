WITH newest AS (
    SELECT * FROM $member_symbols WHERE run_at = (SELECT max(run_at) FROM feed_payloads WHERE feed = 'members')
), roles AS (
    SELECT symbol, list_name AS role FROM newest WHERE list_name IN ('broad_index', 'extra_liquid', 'liquid_options')
    UNION ALL
    SELECT symbol, 'broad_index' FROM newest
    WHERE list_name = 'broad_fallback' AND batch_id NOT IN (SELECT batch_id FROM newest WHERE list_name = 'broad_index')
    UNION ALL
    SELECT ticker, if(is_active, 'active', 'inactive') FROM stock_universe WHERE ticker IS NOT NULL
)
SELECT replace(symbol, '.', '-') AS ticker, bool_or(role = 'broad_index') AS in_index,
    bool_or(role = 'extra_liquid') AS is_extra, bool_or(role = 'liquid_options') AS has_options,
    in_index OR is_extra AS is_active, bool_or(role = 'active') AS was_active
FROM roles
GROUP BY 1
