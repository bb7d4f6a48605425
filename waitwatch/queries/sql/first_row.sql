SELECT partition_key, count(*) OVER (PARTITION BY partition_key) AS documents, id, purchase_order_number, subtotal
FROM order_store QUALIFY row_number() OVER (PARTITION BY partition_key ORDER BY id) = 1
