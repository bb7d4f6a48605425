SELECT * EXCLUDE (written_at, source, seq) FROM $api_observations
