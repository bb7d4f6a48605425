SELECT id, form_key, rundate, category_key || ' - ' || office_key AS catg_office_key, time_val, time_units
FROM observations ORDER BY rundate, id
