SELECT form_key, category_key, office_key, time_val, count(*) OVER category AS offices,
       (rank() OVER (category ORDER BY time_val))::INT AS speed_rank,
       min(time_val) OVER category AS fastest_val, median(time_val) OVER category AS median_val
FROM $latest_points WHERE rundate >= (SELECT max(rundate) FROM observations) - 7
WINDOW category AS (PARTITION BY form_key, category_key)
