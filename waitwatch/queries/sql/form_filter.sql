SELECT * FROM observations WHERE form_key = 'Q-100 | Keeper''s Permit'
