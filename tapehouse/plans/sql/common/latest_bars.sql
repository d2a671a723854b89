-- Each ticker's newest bar.
SELECT * FROM $changes QUALIFY date = max(date) OVER (PARTITION BY ticker)
