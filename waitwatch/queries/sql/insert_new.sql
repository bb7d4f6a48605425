SELECT seq, partition_key, id,
       CASE WHEN NOT valid THEN 'invalid'
            WHEN written_at IS NULL AND seq = min(seq) OVER (PARTITION BY partition_key, id, valid) THEN 'created'
            ELSE 'conflict' END AS outcome
FROM $requests LEFT JOIN order_store USING (partition_key, id) WHERE request_kind = 'create'
