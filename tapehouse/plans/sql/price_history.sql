SELECT * EXCLUDE (adjusted_for_splits) FROM $adjusted_bars WHERE date >= DATE '2026-02-11' ORDER BY ticker, date
