SELECT * EXCLUDE (written_at, seq) FROM (SELECT * FROM $api_observations UNION ALL SELECT * FROM $page_observations)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, source) = 1
