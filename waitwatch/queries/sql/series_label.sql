SELECT DISTINCT form_key, category_key, office_key, category_key || ' - ' || office_key AS catg_office_key
FROM observations
