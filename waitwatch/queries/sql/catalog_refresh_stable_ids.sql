WITH listed AS (SELECT form_key, category_key, office_key, min(option_id) AS appearance FROM $crawled GROUP BY ALL)
SELECT option_id, form_key, category_key, office_key, api_url, appearance IS NOT NULL AS listed
FROM form_options LEFT JOIN listed USING (form_key, category_key, office_key)
UNION ALL
SELECT (SELECT coalesce(max(option_id), 0) FROM form_options) + row_number() OVER (ORDER BY appearance),
       form_key, category_key, office_key, NULL, true
FROM listed ANTI JOIN form_options USING (form_key, category_key, office_key)
