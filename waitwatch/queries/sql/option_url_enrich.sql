SELECT option_id, form_key, category_key, office_key,
       coalesce(requested_at, gather_date) AS gather_date, coalesce(url, api_url) AS api_url
FROM form_options LEFT JOIN $time_requests USING (option_id)
QUALIFY row_number() OVER (PARTITION BY option_id ORDER BY seq DESC) = 1
