SELECT option_id, split_part(form_key, ' | ', 1) AS form_code, split_part(office_key, ' ', 1) AS office_prefix
FROM form_options
