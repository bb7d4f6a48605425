SELECT partition_key, id, ttl, written_at FROM order_store
WHERE ttl IS NULL OR epoch_us(written_at) + ttl::HUGEINT * 1000000 > epoch_us(TIMESTAMP '2024-05-15')
