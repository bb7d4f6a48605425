SELECT l.form_key, l.category_key, l.office_key, l.rundate, l.time_val,
       ((SELECT max(rundate) FROM observations) - l.rundate)::INT AS age_days,
       arg_max(p.time_val, p.rundate) AS previous_val, max(p.rundate) AS previous_date
FROM $latest_points l LEFT JOIN $points p
  ON p.form_key = l.form_key AND p.category_key = l.category_key AND p.office_key = l.office_key
      AND p.time_val <> l.time_val
GROUP BY l.form_key, l.category_key, l.office_key, l.rundate, l.time_val
