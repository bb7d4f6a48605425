SELECT id, rundate, form_key, category_key, office_key, publication_date, form_result_msg
FROM observations WHERE form_result_msg IS NOT NULL
