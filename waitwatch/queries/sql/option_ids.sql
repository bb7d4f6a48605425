SELECT option_id, form_key, category_key, office_key FROM $crawled
