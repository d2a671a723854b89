-- Each landed response once, with its text as `doc` if that is JSON.
SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM feed_payloads
