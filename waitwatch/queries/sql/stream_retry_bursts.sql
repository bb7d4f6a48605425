WITH marked AS (
    SELECT *, fetched_at > lag(fetched_at)
           OVER (PARTITION BY option_id ORDER BY fetched_at) + INTERVAL 300 SECONDS AS apart
    FROM (SELECT DISTINCT * FROM api_payloads))
SELECT option_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS fetches,
       count(*) - count(body) AS failed
FROM (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY option_id ORDER BY fetched_at) AS burst FROM marked)
GROUP BY option_id, burst HAVING count(*) >= 3
