SELECT option_id, rundate, seq, form_key, category_key, office_key, body
FROM $latest_payloads JOIN form_options USING (option_id)
