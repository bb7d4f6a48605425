WITH entry AS (
    SELECT partition_key, id, NULL::BIGINT AS seq, order_items AS items FROM order_store
    UNION ALL
    SELECT partition_key, id, seq, list_transform(json_extract(document, '$.items[*]'), lambda item: $typed_item)
    FROM $requests)
SELECT partition_key, id, seq, item_position, item.order_qty, item.product_id, item.product_code, item.product_name,
       item.currency_code, item.line_price
FROM (SELECT partition_key, id, seq, generate_subscripts(items, 1)::INT AS item_position, unnest(items) AS item
FROM entry)
