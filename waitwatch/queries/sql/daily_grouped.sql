SELECT rundate, form_key, category_key, office_key, time_val, time_units
FROM observations
QUALIFY row_number() OVER (PARTITION BY rundate, form_key, category_key, office_key ORDER BY id DESC) = 1
ORDER BY form_key, rundate, category_key, office_key
