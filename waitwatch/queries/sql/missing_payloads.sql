WITH expected AS (
    SELECT option_id, api_url, unnest(generate_series(DATE '2024-05-01', DATE '2024-05-21',
           INTERVAL 1 DAY))::DATE AS rundate
    FROM form_options)
SELECT rundate, option_id, CASE WHEN api_url IS NULL THEN 'no_url' ELSE 'missing' END AS problem
FROM expected ANTI JOIN api_payloads USING (option_id, rundate)
UNION ALL
SELECT DISTINCT rundate, option_id, 'unknown_option'
FROM api_payloads ANTI JOIN form_options USING (option_id)
WHERE rundate BETWEEN DATE '2024-05-01' AND DATE '2024-05-21'
