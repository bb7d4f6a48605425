WITH RECURSIVE node AS (
    SELECT seq, rundate, '$' AS path, $json_body AS value, coalesce(json_type($json_body), 'INVALID') AS kind
    FROM (SELECT DISTINCT seq, rundate, body FROM api_payloads)
    UNION ALL
    SELECT seq, rundate, node.path || CASE WHEN kind = 'ARRAY' THEN '[]' ELSE '.' || child.key END, child.value,
           child.type
    FROM node, json_each(node.value) AS child WHERE kind IN ('OBJECT', 'ARRAY'))
SELECT path, $type_name AS json_type, count(DISTINCT seq) AS responses,
       min(rundate) AS first_rundate, max(rundate) AS last_rundate
FROM node GROUP BY 1, 2
