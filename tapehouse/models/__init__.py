"""Statistical models fitted over the price history and the option quotes."""
