-- Per corporate actions batch, its tickers: all, those with actions, and those with only broken responses.
SELECT batch_id, count(*) AS requested, count(*) FILTER (has_actions) AS succeeded,
    count(*) FILTER (NOT readable) AS failed
FROM (
    SELECT batch_id, source_key,
        coalesce(bool_or(list_has_any(json_keys(doc), ['dividends', 'splits'])), false) AS readable,
        bool_or(len(json_keys(doc, '/dividends')) > 0 OR len(json_keys(doc, '/splits')) > 0) AS has_actions
    FROM $documents
    WHERE feed = 'actions'
    GROUP BY ALL
)
GROUP BY ALL
