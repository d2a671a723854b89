SELECT * FROM $volatility_observations
