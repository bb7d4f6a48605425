SELECT option_id, form_key, category_key, office_key, api_url FROM form_options
