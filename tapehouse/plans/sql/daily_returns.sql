SELECT * FROM $returns
