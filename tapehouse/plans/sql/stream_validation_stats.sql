SELECT * FROM $validation_days
