WITH picked AS (
    SELECT seq, document,
           list_transform(
               json_extract(document, ['$.partitionKey', '$.id', '$.purchase_order_number', '$.order_date',
                                       '$.due_date', '$.shipped_date', '$.delivery.town']),
               lambda value: CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' END) AS texts,
           list_transform(
               json_extract(document, ['$.subtotal', '$.tax_amount', '$.freight', '$.discount_amt', '$.total_due']),
               lambda value: try_cast(value::VARCHAR || '' AS DOUBLE)) AS numbers,
           list_transform(
               json_extract(document, ['$.ttl', '$.delivery.slot.from', '$.delivery.slot.to']),
               lambda value: CASE WHEN json_type(value) LIKE '%INT'
                   THEN try_cast(value ->> '$' AS BIGINT) END) AS wholes
    FROM $requests WHERE document IS NOT NULL)
SELECT seq, texts[1] AS partition_key, texts[2] AS id, texts[3] AS purchase_order_number, texts[4] AS order_date,
       texts[5] AS due_date, texts[6] AS shipped_date, numbers[1] AS subtotal, numbers[2] AS tax_amount,
       numbers[3] AS freight, numbers[4] AS discount_amt, numbers[5] AS total_due, wholes[1] AS ttl,
       texts[7] AS delivery_town, wholes[2] AS delivery_slot_from, wholes[3] AS delivery_slot_to,
       CASE WHEN json_type(document, '$.items') = 'ARRAY'
            THEN list_transform(json_extract(document, '$.items[*]'), lambda item: $typed_item) END AS order_items
FROM picked
