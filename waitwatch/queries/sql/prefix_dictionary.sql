SELECT form_key, category_key, split_part(o.office_key, ' ', 1) AS prefix,
       arg_max(o.office_key, option_id) AS office_key, count(DISTINCT o.office_key) AS label_count
FROM form_options o GROUP BY 1, 2, 3
