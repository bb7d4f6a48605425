SELECT * FROM api_payloads QUALIFY row_number() OVER (PARTITION BY option_id, rundate ORDER BY seq DESC) = 1
