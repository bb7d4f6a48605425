SELECT id, rundate, category_key || ' - ' || office_key AS catg_office_key, time_val, time_units
FROM $history_after_payloads WHERE form_key = 'Q-100 | Keeper''s Permit' ORDER BY rundate
