SELECT *, CASE WHEN len(y) >= 3 THEN coalesce(y[-1] >= y[-2], false)::INT END AS verdict
FROM (SELECT request_id, actor_position, action_state, actor_type,
             list(month ORDER BY month) AS x, list(score ORDER BY month, score NULLS FIRST) AS y
      FROM $chosen_actors JOIN $scores USING (action_state, actor_type)
      WHERE event_year >= first_year GROUP BY ALL)
