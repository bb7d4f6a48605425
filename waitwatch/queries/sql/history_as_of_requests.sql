SELECT request_id, count(id) AS visible_rows,
       count(DISTINCT (category_key, office_key)) FILTER (id IS NOT NULL) AS visible_series,
       max(rundate) AS latest_rundate, (requested_at::DATE - max(rundate))::INT AS age_days
FROM (SELECT DISTINCT request_id, requested_at, form_names FROM dashboard_requests WHERE route = '/results')
LEFT JOIN observations ON form_key = form_names AND written_at <= requested_at
GROUP BY request_id, requested_at
