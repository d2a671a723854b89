"""DataFrame-to-DataFrame operators. Each processes all tickers at once, and none reads the system clock."""
