SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses, count(*) - count(body) AS failed,
       count(*) FILTER (fetched_at::DATE > rundate) AS replays
FROM (SELECT DISTINCT * FROM api_payloads) GROUP BY 1
