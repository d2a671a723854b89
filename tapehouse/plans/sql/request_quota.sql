SELECT *, request_number <= 1000 AS allowed FROM $numbered_requests
