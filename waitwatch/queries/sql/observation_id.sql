SELECT DISTINCT option_id, rundate, $id AS id FROM api_payloads
