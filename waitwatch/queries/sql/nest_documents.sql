SELECT o_orderkey::VARCHAR AS id, o_custkey::VARCHAR AS partition_key, o_totalprice AS total_due,
       coalesce(order_items, []) AS order_items
FROM orders LEFT JOIN (
    SELECT l_orderkey, list(
        struct_pack(line_number := l_linenumber, product_id := l_partkey, order_qty := l_quantity,
                    line_price := l_extendedprice, product_name := p_name, unit_price := p_retailprice)
        ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_quantity NULLS FIRST, l_extendedprice NULLS FIRST
    ) AS order_items
    FROM lineitem LEFT JOIN part ON p_partkey = l_partkey GROUP BY l_orderkey
) ON l_orderkey = o_orderkey
