WITH asked AS (
    SELECT * FROM dashboard_requests WHERE route = '/results'
    QUALIFY row_number() OVER (PARTITION BY form_names ORDER BY request_id DESC) = 1),
line AS (
    SELECT form_key, category_key || ' - ' || office_key AS name, request_id, list(rundate ORDER BY rundate, id) AS x,
           list(CASE WHEN isfinite(time_val) THEN time_val END ORDER BY rundate, id) AS y
    FROM observations JOIN asked ON form_key = form_names AND written_at <= requested_at GROUP BY 1, 2, 3)
SELECT form_key, name, request_id, (row_number() OVER (PARTITION BY form_key ORDER BY x[1], name))::INT AS line_no, x, y
FROM line
