-- The valid requests of each key applied one at a time, with the state after each.
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY partition_key, id ORDER BY seq) AS step FROM $requested_summaries),
walk AS (
    SELECT partition_key, id, 0::BIGINT AS step, NULL::BIGINT AS seq, NULL::VARCHAR AS outcome,
           CASE WHEN written_at IS NOT NULL
               THEN struct_pack(purchase_order_number, subtotal, item_count, written_at) END AS doc
    FROM $stored_summaries FULL JOIN (SELECT DISTINCT partition_key, id FROM numbered) USING (partition_key, id)
    UNION ALL
    SELECT r.partition_key, r.id, r.step, r.seq,
           CASE WHEN request_kind = 'create' AND doc IS NOT NULL THEN 'conflict'
                WHEN request_kind NOT IN ('create', 'put') AND doc IS NULL THEN 'not_found' ELSE 'ok' END,
           CASE WHEN request_kind = 'put' OR request_kind = 'create' AND doc IS NULL
                THEN struct_pack(purchase_order_number, subtotal, item_count, written_at)
                WHEN request_kind = 'delete' OR doc IS NULL THEN NULL
                WHEN request_kind IN ('replace', 'upsert')
                THEN struct_update(doc, subtotal := doc.subtotal + 1, written_at := r.written_at)
                ELSE doc END
    FROM walk w JOIN numbered r ON r.partition_key = w.partition_key AND r.id = w.id AND r.step = w.step + 1)
SELECT * FROM walk
