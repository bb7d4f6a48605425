SELECT CASE grouping(form_key, category_key, office_key)
            WHEN 0 THEN 'series' WHEN 1 THEN 'category' WHEN 3 THEN 'form' ELSE 'all' END AS level,
       month_start, form_key, category_key, office_key,
       count(*) AS points, avg(time_val) AS mean_val, min(time_val) AS min_val, max(time_val) AS max_val
FROM (SELECT *, date_trunc('month', rundate)::DATE AS month_start FROM $points)
GROUP BY month_start, ROLLUP (form_key, category_key, office_key)
