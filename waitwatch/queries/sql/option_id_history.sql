WITH island AS (
    SELECT *, id[9:] AS option_number, row_number() OVER (PARTITION BY id[9:] ORDER BY rundate, id) AS position,
           row_number() OVER (PARTITION BY id[9:], form_key, category_key, office_key ORDER BY rundate,
           id) AS own_position
    FROM observations)
SELECT option_number, (row_number() OVER (PARTITION BY option_number ORDER BY min(position)))::INT AS version_no,
       form_key, category_key, office_key, min(rundate) AS first_date, max(rundate) AS last_date, count(*) AS row_count
FROM island GROUP BY option_number, form_key, category_key, office_key, position - own_position
