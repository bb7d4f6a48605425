-- Each order request once. `document` is its doc if that is a JSON object.
SELECT *, partition_key IS NOT NULL AND id IS NOT NULL AND coalesce(
       request_kind IN ('read', 'replace', 'upsert', 'delete')
       OR request_kind IN ('create', 'put') AND document IS NOT NULL, false) AS valid
FROM (SELECT *, CASE WHEN json_type($json_body) = 'OBJECT' THEN body::JSON END AS document
      FROM (SELECT DISTINCT *, doc AS body FROM order_requests))
