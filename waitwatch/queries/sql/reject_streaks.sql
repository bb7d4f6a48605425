WITH day AS (
    SELECT form_key, category_key, office_key, rundate, count(form_result_msg) = count(*) AS failed,
           arg_max(form_result_msg, id) AS message
    FROM observations GROUP BY form_key, category_key, office_key, rundate),
island AS (
    SELECT *, max(rundate) OVER (PARTITION BY form_key, category_key, office_key) AS last_recorded,
           row_number() OVER (PARTITION BY form_key, category_key, office_key ORDER BY rundate)
           - row_number() OVER (PARTITION BY form_key, category_key, office_key, failed ORDER BY rundate) AS island
    FROM day)
SELECT form_key, category_key, office_key, min(rundate) AS first_date, max(rundate) AS last_date,
       count(*) AS failed_days,
       max(rundate) = last_recorded AS ongoing, arg_max(message, rundate) AS last_message
FROM island WHERE failed GROUP BY form_key, category_key, office_key, last_recorded, island.island HAVING count(*) >= 3
