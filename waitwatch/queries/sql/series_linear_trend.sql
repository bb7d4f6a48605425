SELECT form_key, category_key, office_key, count(*) AS points, min(rundate) AS first_date, max(rundate) AS last_date,
       regr_slope(time_val, day) AS months_per_day, regr_intercept(time_val, day) AS fitted_last
FROM (SELECT *, rundate - max(rundate) OVER (PARTITION BY form_key, category_key, office_key) AS day FROM $points)
GROUP BY ALL HAVING count(*) >= 3
