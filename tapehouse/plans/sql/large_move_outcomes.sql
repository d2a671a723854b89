-- The outcomes that the large-move model predicts.
SELECT ticker, date, 20 * abs(close - open) > open AS large FROM daily_bars WHERE open > 0
