WITH moves AS (
    SELECT ticker, change_pct / 100 AS move, avg(move) OVER (PARTITION BY date) AS market
    FROM $changes
    WHERE open > 0 AND close > 0
), fits AS (
    SELECT ticker, count(*) AS move_count, count(*) >= 3 AND min(market) < max(market) AS can_fit,
        min(move) < max(move) AS varies, covar_pop(move, market) / var_pop(market) AS slope,
        avg(move) - slope * avg(market) AS intercept, corr(move, market) AS correlation
    FROM moves
    GROUP BY ticker
)
SELECT ticker, move_count, if(can_fit, intercept, NULL) AS alpha, if(can_fit, slope, NULL) AS beta,
    if(can_fit AND varies, correlation * correlation, NULL) AS r_squared
FROM fits
