SELECT * FROM $history_after_payloads
