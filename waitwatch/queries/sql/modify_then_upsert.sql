SELECT partition_key, id, purchase_order_number, s.subtotal + count(seq) AS subtotal, item_count,
       coalesce(arg_max(requested_at, seq), s.written_at) AS written_at
FROM $stored_summaries s LEFT JOIN (SELECT * FROM $requests WHERE request_kind = 'upsert') USING (partition_key, id)
GROUP BY partition_key, id, purchase_order_number, s.subtotal, item_count, s.written_at
