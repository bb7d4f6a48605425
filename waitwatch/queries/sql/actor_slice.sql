SELECT request_id, actor_position, event_year, month_year, actor_type, events_count, norm_scale
FROM $chosen_actors JOIN $dated_totals USING (action_state, actor_type)
WHERE event_year >= first_year AND regexp_full_match(month_year, '[0-9]{6}')
