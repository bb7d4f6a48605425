SELECT * FROM $page_observations
