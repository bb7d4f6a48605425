WITH crawled AS $crawled
SELECT option_id, form_key, category_key, office_key, gather_date, NULL::VARCHAR AS api_url FROM crawled
UNION ALL
SELECT * FROM form_options WHERE option_id NOT IN (SELECT option_id FROM crawled)
