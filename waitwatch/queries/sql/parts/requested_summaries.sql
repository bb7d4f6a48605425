SELECT seq, request_kind, partition_key, id,
       CASE WHEN json_type(document, '$.purchase_order_number') = 'VARCHAR'
            THEN document ->> '$.purchase_order_number' END AS purchase_order_number,
       try_cast((document -> '$.subtotal')::VARCHAR || '' AS DOUBLE) AS subtotal,
       CASE WHEN json_type(document, '$.items') = 'ARRAY'
           THEN json_array_length(document, '$.items')::INT END AS item_count,
       requested_at AS written_at
FROM $requests WHERE valid
