SELECT form_key, category_key, office_key, point_date + age AS rundate, arg_min(value, age) AS time_val,
       min(age) AS stale_days
FROM (SELECT form_key, category_key, office_key, rundate AS point_date, time_val AS value, unnest(range(8))::INT AS age
      FROM $points)
WHERE point_date + age <= (SELECT max(rundate) FROM observations) GROUP BY 1, 2, 3, 4
