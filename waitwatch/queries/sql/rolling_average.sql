SELECT *, count(*) OVER recent AS points, avg(time_val) OVER recent AS mean_val,
       min(time_val) OVER recent AS min_val, max(time_val) OVER recent AS max_val
FROM $points
WINDOW recent AS (PARTITION BY form_key, category_key, office_key ORDER BY rundate RANGE INTERVAL 29 DAYS PRECEDING)
