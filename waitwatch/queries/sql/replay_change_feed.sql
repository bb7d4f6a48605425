SELECT id, n.rundate,
       CASE WHEN o.rundate IS NULL THEN 'inserted'
            WHEN o.form_result_msg IS NOT NULL AND n.form_result_msg IS NULL THEN 'repaired'
            WHEN o.form_result_msg IS NULL AND n.form_result_msg IS NOT NULL THEN 'broken'
            WHEN (o.rundate, o.form_key, o.category_key, o.office_key, o.publication_date, o.service_request_date,
                  o.time_units, o.form_result_msg, o.time_val IS NULL) IS DISTINCT FROM
                 (n.rundate, n.form_key, n.category_key, n.office_key, n.publication_date, n.service_request_date,
                  n.time_units, n.form_result_msg, n.time_val IS NULL)
              OR o.time_val <> n.time_val AND abs(o.time_val - n.time_val) > 1e-9 THEN 'updated' END AS change,
       o.time_val AS old_val, n.time_val AS new_val
FROM $api_observations n LEFT JOIN observations o USING (id)
WHERE change IS NOT NULL
