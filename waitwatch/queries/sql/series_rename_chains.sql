WITH RECURSIVE series AS (
    SELECT form_key, category_key, office_key, min(rundate) AS first_date, max(rundate) AS last_date,
           first(id ORDER BY rundate, id)[9:] AS first_number, first(id ORDER BY rundate DESC, id)[9:] AS last_number
    FROM observations GROUP BY ALL),
link AS (
    SELECT form_key, category_key, a.office_key AS current_office_key,
           first(b.office_key ORDER BY b.first_date, b.office_key) AS successor
    FROM series a JOIN series b USING (form_key, category_key)
    WHERE b.first_date - a.last_date BETWEEN 1 AND 7 AND a.last_number = b.first_number GROUP BY ALL),
walk AS (
    SELECT form_key, category_key, office_key, office_key AS current_office_key, 0 AS hops FROM series
    UNION ALL
    SELECT form_key, category_key, office_key, successor, hops + 1
    FROM walk JOIN link USING (form_key, category_key, current_office_key))
SELECT * FROM walk QUALIFY hops = max(hops) OVER (PARTITION BY form_key, category_key, office_key)
