SELECT * EXCLUDE (received_at, bad_columns), len(bad_columns) = 0 AS accepted, bad_columns FROM $conformed_quotes
