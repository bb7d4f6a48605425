SELECT action_state, actor_type, event_year, try_cast(month_year AS INT) AS month, $score AS score
FROM $dated_totals WHERE regexp_full_match(month_year, '[0-9]{6}')
