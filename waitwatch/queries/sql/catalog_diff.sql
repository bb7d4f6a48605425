SELECT form_key, category_key, office_key, old_id, new_id,
       CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed'
            WHEN old_id = new_id THEN 'unchanged' ELSE 'renumbered' END AS change
FROM (SELECT form_key, category_key, office_key, min(option_id) AS old_id FROM form_options GROUP BY ALL)
FULL JOIN (SELECT form_key, category_key, office_key, min(option_id) AS new_id FROM $crawled GROUP BY ALL)
USING (form_key, category_key, office_key)
