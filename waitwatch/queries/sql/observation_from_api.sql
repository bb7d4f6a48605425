SELECT * FROM $api_observations
