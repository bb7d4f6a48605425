SELECT id, coalesce(a.rundate, p.rundate) AS rundate,
       a.time_val AS api_val, a.time_units AS api_units, p.time_val AS page_val, p.time_units AS page_units,
       CASE WHEN p.rundate IS NULL THEN 'api_only'
            WHEN a.rundate IS NULL THEN 'page_only'
            WHEN a.form_result_msg IS NOT NULL AND p.form_result_msg IS NOT NULL THEN 'both_rejected'
            WHEN a.form_result_msg IS NOT NULL THEN 'api_rejected'
            WHEN p.form_result_msg IS NOT NULL THEN 'page_rejected'
            WHEN a.time_units = p.time_units AND abs(a.time_val - p.time_val) <= 1e-9 THEN 'agree'
            ELSE 'differ' END AS status
FROM $api_observations a FULL JOIN $page_observations p USING (id)
