SELECT * EXCLUDE (entry) FROM $range_entries
