SELECT request_id, t.* FROM $impact_requests JOIN $dated_totals t USING (action_state)
WHERE len(actors) > 1 AND actor_type IS NOT NULL AND list_contains(actors, actor_type) AND event_year >= 2013
