SELECT request_id, action_state, unnest(actors) AS actor_type, generate_subscripts(actors, 1)::INT AS actor_position,
       CASE WHEN len(actors) = 1 THEN 2010 ELSE 2013 END AS first_year
FROM $impact_requests
