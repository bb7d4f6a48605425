WITH lagged AS (
    SELECT *, rundate - CASE
        WHEN contains(publication_date, '0000') THEN NULL
        WHEN regexp_full_match(publication_date, '\d{4}-\d\d-\d\d') THEN try_cast(publication_date AS DATE)
        WHEN regexp_full_match(publication_date, '[A-Z][a-z]+ \d\d?, \d{4}')
         AND starts_with(publication_date, monthname(try_strptime(publication_date, '%B %d, %Y')) || ' ')
        THEN try_strptime(publication_date, '%B %d, %Y')::DATE END AS lag
    FROM observations)
SELECT form_key, date_trunc('month', rundate)::DATE AS month_start, count(lag) AS dated,
       count(*) - count(publication_date) AS undated, count(publication_date) FILTER (lag IS NULL) AS unreadable,
       avg(lag) AS mean_lag_days, max(lag)::INT AS max_lag_days
FROM lagged GROUP BY 1, 2
