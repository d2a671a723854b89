-- The rows of the enclosing statement's `arrivals` whose batch has no impossible bar.
SELECT * FROM arrivals
QUALIFY bool_and(coalesce(
    length(ticker) <= 10 AND low >= 0.01 AND high <= 100000 AND open BETWEEN low AND high AND close BETWEEN low AND high
    AND volume >= 0 AND date <= timezone('America/New_York', run_at)::DATE, false)) OVER (PARTITION BY batch_id)
