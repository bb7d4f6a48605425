WITH island AS (
    SELECT *, row_number() OVER (PARTITION BY form_key, category_key, office_key ORDER BY rundate)
              - row_number() OVER (PARTITION BY form_key, category_key, office_key, time_val ORDER BY rundate) AS run
    FROM $points)
SELECT form_key, category_key, office_key, min(rundate) AS valid_from, max(rundate) AS last_seen,
       lead(min(rundate)) OVER (PARTITION BY form_key, category_key, office_key ORDER BY min(rundate)) AS valid_to,
       time_val, count(*) AS points
FROM island GROUP BY form_key, category_key, office_key, time_val, run
