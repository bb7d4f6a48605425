SELECT partition_key, id, order_date, due_date, subtotal, discount_amt, order_items, ttl, written_at FROM order_store
