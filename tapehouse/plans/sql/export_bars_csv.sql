SELECT * FROM daily_bars WHERE date >= DATE '2025-01-01'
