SELECT *, CASE WHEN time_val > 1.25 * previous_val THEN 'up' WHEN time_val < 0.75 * previous_val
       THEN 'down' END AS direction
FROM (SELECT *, lag(rundate) OVER days AS previous_date, lag(time_val) OVER days AS previous_val
      FROM $points WINDOW days AS (PARTITION BY form_key, category_key, office_key ORDER BY rundate))
WHERE direction IS NOT NULL
