SELECT form_key, category_key || ' - ' || office_key AS name, list(rundate ORDER BY rundate, id) AS x,
       list(CASE WHEN isfinite(time_val) THEN time_val END ORDER BY rundate, id) AS y
FROM observations GROUP BY 1, 2
