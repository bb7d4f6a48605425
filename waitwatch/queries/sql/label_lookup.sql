SELECT request_id, split_part(form_names, ' | ', 1) AS code, arg_max(form_key, option_id) AS form_key
FROM dashboard_requests LEFT JOIN form_options ON split_part(form_key, ' | ', 1) = split_part(form_names, ' | ', 1)
WHERE form_names IS NOT NULL GROUP BY 1, 2
