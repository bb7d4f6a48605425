SELECT request_id,
       (CASE WHEN len(actors) = 0 THEN dense_rank() OVER (PARTITION BY request_id ORDER BY month_year DESC NULLS LAST)
             ELSE dense_rank() OVER (PARTITION BY request_id ORDER BY month_year NULLS FIRST) END)::INT AS month_rank,
       t.*
FROM $impact_requests JOIN $dated_totals t USING (action_state)
WHERE event_year >= CASE WHEN len(actors) = 1 THEN 2010 ELSE 2013 END
  AND (len(actors) = 0 OR (actor_type IS NOT NULL AND list_contains(actors, actor_type)))
ORDER BY request_id, month_rank
