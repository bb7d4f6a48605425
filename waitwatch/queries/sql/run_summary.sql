SELECT rundate, count(*) AS recorded, count(form_result_msg) AS rejects,
       count(*) FILTER (form_result_msg IS NULL AND time_units = 'Months' AND isfinite(time_val)) AS in_months,
       recorded - rejects - in_months AS unusable, count(DISTINCT form_key) AS forms,
       count(*) FILTER (written_at::DATE > rundate) AS late
FROM observations GROUP BY rundate
