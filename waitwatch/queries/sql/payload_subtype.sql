SELECT seq, coalesce(json_exists(document, '$.data.processing_time.subtypes[0]'), false) AS has_subtype,
       document ->> '$.data.processing_time.subtypes[0].publication_date' AS publication_date,
       document ->> '$.data.processing_time.subtypes[0].service_request_date' AS service_request_date
FROM (SELECT DISTINCT seq, $json_body AS document FROM api_payloads)
