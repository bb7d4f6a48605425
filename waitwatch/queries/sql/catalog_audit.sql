SELECT option_id, 'no_url' AS problem, NULL::BIGINT AS other_id FROM form_options WHERE api_url IS NULL
UNION ALL
SELECT a.option_id, 'shared_url', min(b.option_id)
FROM form_options a JOIN form_options b USING (api_url)
WHERE a.form_key <> b.form_key OR a.category_key <> b.category_key OR a.office_key <> b.office_key
GROUP BY a.option_id
UNION ALL
SELECT a.option_id, 'repeated_labels', min(b.option_id)
FROM form_options a JOIN form_options b USING (form_key, category_key, office_key)
WHERE b.option_id < a.option_id
GROUP BY a.option_id
UNION ALL
SELECT option_id, 'never_timed', NULL
FROM form_options
ANTI JOIN (SELECT * FROM observations WHERE time_val IS NOT NULL) USING (form_key, category_key, office_key)
