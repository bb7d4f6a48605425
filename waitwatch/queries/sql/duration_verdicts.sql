SELECT form_key, category_key, office_key, count(*) AS month_count, max(month) AS last_month,
       list(value ORDER BY month)[-2] AS previous_val, arg_max(value, month) AS last_val,
       (last_val >= previous_val)::INT AS verdict
FROM (SELECT form_key, category_key, office_key, date_trunc('month', rundate)::DATE AS month,
             arg_max(time_val, rundate) AS value
      FROM $points GROUP BY ALL)
GROUP BY form_key, category_key, office_key HAVING count(*) >= 3
