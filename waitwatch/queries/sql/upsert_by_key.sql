SELECT * EXCLUDE (seq, request_kind)
FROM (SELECT * FROM $requested_summaries WHERE request_kind = 'put' UNION ALL BY NAME SELECT * FROM $stored_summaries)
QUALIFY row_number() OVER (PARTITION BY partition_key, id ORDER BY seq DESC NULLS LAST) = 1
