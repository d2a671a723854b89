SELECT identifier, session_start, max(ts) AS last_request, last_request + to_seconds(3600) AS resets_at,
    count(*) AS requests, count(*) FILTER (request_number <= 1000) AS allowed, requests - allowed AS refused
FROM $numbered_requests
GROUP BY 1, 2
