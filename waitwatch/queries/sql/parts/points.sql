-- Per series and day, the finite time in months with the greatest id.
SELECT form_key, category_key, office_key, rundate, time_val
FROM observations
WHERE time_units = 'Months' AND isfinite(time_val)
QUALIFY row_number() OVER (PARTITION BY form_key, category_key, office_key, rundate ORDER BY id DESC) = 1
