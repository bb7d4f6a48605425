SELECT * EXCLUDE (written_at, source, seq) FROM $api_observations
UNION ALL
SELECT * EXCLUDE (written_at) FROM observations WHERE id NOT IN (SELECT id FROM $api_observations)
