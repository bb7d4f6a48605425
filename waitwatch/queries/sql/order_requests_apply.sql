SELECT partition_key, id, doc.*
FROM (SELECT * FROM $walked_requests QUALIFY step = max(step) OVER (PARTITION BY partition_key, id))
WHERE doc IS NOT NULL
