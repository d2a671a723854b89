SELECT ticker, ex_date, amount FROM dividends WHERE ex_date >= DATE '2026-02-11' ORDER BY ex_date DESC, ticker
