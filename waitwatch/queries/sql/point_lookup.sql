SELECT seq, partition_key, id, written_at IS NOT NULL AS found, subtotal
FROM $requests LEFT JOIN order_store USING (partition_key, id) WHERE request_kind = 'read'
