SELECT * FROM $stored_summaries
ANTI JOIN (SELECT * FROM order_requests WHERE request_kind = 'delete') USING (partition_key, id)
