WITH symbols AS $member_symbols
SELECT batch_id, list_name AS index_name, replace(symbol, '.', '-') AS ticker, false AS from_fallback
FROM symbols WHERE list_name = 'broad_index'
UNION
SELECT batch_id, list_name, symbol, false FROM symbols WHERE list_name = 'tech_index'
UNION
SELECT batch_id, 'broad_index', symbol, true FROM symbols
WHERE list_name = 'broad_fallback' AND batch_id NOT IN (SELECT batch_id FROM symbols WHERE list_name = 'broad_index')
