SELECT rundate, category_key || ' - ' || office_key AS catg_office_key, time_val, time_units
FROM observations WHERE form_key = 'Q-100 | Keeper''s Permit' ORDER BY rundate
