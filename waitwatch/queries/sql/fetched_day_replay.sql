WITH responses AS (SELECT *, NULL AS fetched_at, NULL AS seq FROM $captured_answers),
replayed AS (SELECT * EXCLUDE (written_at, source, seq) FROM $parsed_responses)
SELECT * FROM replayed
UNION ALL
SELECT * EXCLUDE (written_at) FROM observations WHERE id NOT IN (SELECT id FROM replayed)
