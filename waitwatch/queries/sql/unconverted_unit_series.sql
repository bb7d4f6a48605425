WITH drawn AS (
    SELECT form_key, category_key, office_key, time_units, count(*) AS row_count, min(rundate) AS first_date,
           max(rundate) AS last_date, last(time_val ORDER BY rundate, id) AS latest_val
    FROM observations WHERE isfinite(time_val) GROUP BY 1, 2, 3, 4)
SELECT *, (sum(CASE WHEN time_units = 'Months' THEN row_count ELSE 0 END)
           OVER (PARTITION BY form_key, category_key, office_key))::BIGINT AS months_rows
FROM drawn QUALIFY time_units IS DISTINCT FROM 'Months'
