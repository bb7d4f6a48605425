SELECT row_number() OVER (ORDER BY rundate, category_key, office_key, id) AS row_position,
       rundate, form_key, category_key || ' - ' || office_key AS catg_office_key, time_val, time_units
FROM observations WHERE form_key = 'Q-100 | Keeper''s Permit' ORDER BY row_position
