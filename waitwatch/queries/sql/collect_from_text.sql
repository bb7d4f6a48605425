SELECT * EXCLUDE (publication_date, service_request_date, written_at, source, seq) FROM $page_observations
