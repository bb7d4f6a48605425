SELECT *, CASE WHEN time_val > 3 * median_val THEN 'high' WHEN 3 * time_val < median_val THEN 'low' END AS direction
FROM (SELECT form_key, category_key, office_key, p.rundate, p.time_val,
             median(n.time_val) AS median_val, count(*) AS neighbours
      FROM $points p JOIN $points n USING (form_key, category_key, office_key)
      WHERE abs(n.rundate - p.rundate) BETWEEN 1 AND 7 GROUP BY ALL)
WHERE neighbours >= 5 AND direction IS NOT NULL
