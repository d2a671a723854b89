WITH findings AS $quote_findings,
sections AS (
    SELECT batch_id, severity, if(severity = 'error', 'Errors:', 'Warnings:') || string_agg(
        format('{}  - {}: {} of {} ({}%)', chr(10), rule, violations, total,
            (((20000 * violations + total) // (2 * total)) * 0.01)::VARCHAR), '' ORDER BY rule) AS section
    FROM findings WHERE triggered
    GROUP BY 1, 2
)
SELECT *, concat_ws(chr(10),
    'Validation of option quotes, batch ' || batch_id,
    strftime(timezone('UTC', validated_at), 'Time: %Y-%m-%d %H:%M:%S UTC'),
    if(success, 'Outcome: PASSED', 'Outcome: FAILED'),
    (SELECT string_agg(section, chr(10) ORDER BY severity) FROM sections s WHERE s.batch_id = v.batch_id)) AS report
FROM $verdicts v
