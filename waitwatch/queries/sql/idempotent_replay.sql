WITH replayed AS (SELECT * EXCLUDE (written_at, source, seq) FROM $api_observations WHERE rundate = DATE '2024-04-29')
SELECT * FROM replayed
UNION ALL
SELECT * EXCLUDE (written_at) FROM observations WHERE id NOT IN (SELECT id FROM replayed)
