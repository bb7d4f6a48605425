SELECT request_id, t.* FROM $impact_requests JOIN $dated_totals t USING (action_state)
WHERE len(actors) = 1 AND actor_type = actors[1] AND event_year >= 2010
