WITH responses AS (SELECT *, NULL AS fetched_at, NULL AS seq FROM $captured_answers)
SELECT * EXCLUDE (written_at, source, seq) FROM $parsed_responses
