SELECT * EXCLUDE (option_id) FROM $crawled
