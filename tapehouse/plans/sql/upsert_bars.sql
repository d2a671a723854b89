SELECT * FROM $upserted_bars
