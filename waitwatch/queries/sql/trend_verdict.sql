SELECT action_state, actor_type, points, last_month, y[-2] AS previous_score, y[-1] AS last_score,
       coalesce(y[-1] >= y[-2], false)::INT AS verdict
FROM (SELECT action_state, actor_type, count(*) AS points, max(month) AS last_month,
             list(score ORDER BY month, score NULLS FIRST) AS y
      FROM $scores WHERE event_year >= 2013 AND action_state IS NOT NULL AND actor_type IS NOT NULL GROUP BY ALL)
WHERE points >= 3
