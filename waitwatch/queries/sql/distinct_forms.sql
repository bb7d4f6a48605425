SELECT DISTINCT form_key FROM observations
