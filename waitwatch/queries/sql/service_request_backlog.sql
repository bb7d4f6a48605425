WITH lagged AS (
    SELECT *, rundate - CASE
        WHEN contains(given, '0000') THEN NULL
        WHEN regexp_full_match(given, '\d{4}-\d\d-\d\d') THEN try_cast(given AS DATE)
        WHEN regexp_full_match(given, '[A-Z][a-z]+ \d\d?, \d{4}')
         AND starts_with(given, monthname(try_strptime(given, '%B %d, %Y')) || ' ')
        THEN try_strptime(given, '%B %d, %Y')::DATE END AS lag
    FROM (SELECT *, service_request_date AS given FROM observations))
SELECT form_key, date_trunc('month', rundate)::DATE AS month_start, count(lag) AS dated,
       count(*) - count(given) AS undated, count(given) FILTER (lag IS NULL) AS unreadable,
       min(lag)::INT AS min_backlog_days, avg(lag) AS mean_backlog_days, max(lag)::INT AS max_backlog_days
FROM lagged GROUP BY 1, 2
