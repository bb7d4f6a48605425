SELECT option_id, DATE '2024-05-22' AS rundate, api_url IS NULL AS no_url, try(decode(response_body)) AS body
FROM form_options LEFT JOIN (
    SELECT url, response_body FROM request_log QUALIFY row_number() OVER (PARTITION BY url ORDER BY seq DESC) = 1
) ON url = api_url
