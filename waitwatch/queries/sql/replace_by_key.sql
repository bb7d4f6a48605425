SELECT partition_key, id, count(seq) AS changes, s.subtotal + count(seq) AS subtotal, total_due,
       coalesce(arg_max(requested_at, seq), s.written_at) AS written_at
FROM order_store s
LEFT JOIN (SELECT * FROM $requests WHERE request_kind IN ('replace', 'upsert')) USING (partition_key, id)
GROUP BY partition_key, id, s.subtotal, total_due, s.written_at
