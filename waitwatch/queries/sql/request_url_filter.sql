SELECT DISTINCT seq, option_id, requested_at, url FROM $time_requests
