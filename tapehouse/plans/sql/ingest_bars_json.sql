SELECT payload_id, date, batch_id, ticker, open, high, low, close, volume FROM $json_bars
