SELECT seq, request_kind, r.partition_key, r.id, coalesce(outcome, 'invalid') AS outcome
FROM $requests r LEFT JOIN $walked_requests USING (seq)
