-- Each distinct request of a known caller, numbered within its session.
SELECT *, row_number() OVER (PARTITION BY identifier, session_start ORDER BY ts, request_id) AS request_number
FROM (
    SELECT request_id, identifier, ts,
        max(ts) FILTER (gap IS NULL OR gap > 3600000000) OVER (PARTITION BY identifier ORDER BY ts, request_id)
            AS session_start
    FROM (
        SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY identifier ORDER BY ts, request_id)) AS gap
        FROM (SELECT DISTINCT * FROM price_requests WHERE identifier IS NOT NULL)
    )
)
