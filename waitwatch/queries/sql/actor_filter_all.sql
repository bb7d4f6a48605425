SELECT request_id, (dense_rank() OVER (PARTITION BY request_id ORDER BY month_year DESC NULLS LAST))::INT AS month_rank,
       t.*
FROM $impact_requests JOIN $dated_totals t USING (action_state)
WHERE len(actors) = 0 AND event_year >= 2013 ORDER BY request_id, month_rank
