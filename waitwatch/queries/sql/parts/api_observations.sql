WITH responses AS $latest_payloads SELECT * FROM $parsed_responses
