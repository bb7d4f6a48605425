SELECT * FROM $ranges
