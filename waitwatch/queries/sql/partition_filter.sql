SELECT partition_key, id, purchase_order_number, order_date, subtotal, total_due, order_items
FROM order_store WHERE partition_key = 'acct-1'
