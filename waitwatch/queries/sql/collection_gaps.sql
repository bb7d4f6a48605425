WITH run AS (SELECT DISTINCT rundate FROM observations),
gap AS (
    SELECT form_key, category_key, office_key, rundate + 1 AS gap_start,
           lead(rundate) OVER (PARTITION BY form_key, category_key, office_key ORDER BY rundate) - 1 AS gap_end
    FROM observations)
SELECT *, (gap_end - gap_start + 1)::INT AS missed_days,
       (missed_days - (SELECT count(*) FROM run WHERE rundate BETWEEN gap_start AND gap_end))::INT AS days_without_run
FROM gap WHERE gap_start <= gap_end
