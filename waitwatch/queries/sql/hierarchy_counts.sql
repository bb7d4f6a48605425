SELECT CASE grouping(form_key, category_key) WHEN 0 THEN 'category' WHEN 1 THEN 'form' ELSE 'all' END AS level,
       form_key, category_key, count(DISTINCT form_key) AS forms,
       count(DISTINCT (form_key, category_key)) AS categories,
       count(DISTINCT office_key) AS offices, count(*) AS option_count
FROM form_options GROUP BY ROLLUP (form_key, category_key)
