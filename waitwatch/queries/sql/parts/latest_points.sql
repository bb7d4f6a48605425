SELECT * FROM $points
QUALIFY row_number() OVER (PARTITION BY form_key, category_key, office_key ORDER BY rundate DESC) = 1
