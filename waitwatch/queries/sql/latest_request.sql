SELECT option_id, seq, url, response_body IS NOT NULL AS has_response, try(decode(response_body)) AS response_text
FROM $time_requests WHERE option_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY option_id ORDER BY seq DESC) = 1
