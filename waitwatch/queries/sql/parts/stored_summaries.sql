SELECT partition_key, id, purchase_order_number, subtotal, len(order_items)::INT AS item_count, written_at
FROM order_store
