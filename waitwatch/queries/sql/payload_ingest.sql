SELECT option_id, rundate, CASE WHEN no_url THEN 'no_url' WHEN body IS NULL THEN 'failed' ELSE 'fetched' END AS status,
       body
FROM $captured_answers
