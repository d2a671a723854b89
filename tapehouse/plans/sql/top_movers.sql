SELECT * FROM $movers
