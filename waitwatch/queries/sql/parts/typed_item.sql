-- The JSON value `item` as a struct. The JSON text of a string keeps its quotes, so it never casts to a number.
struct_pack(
    order_qty := CASE WHEN json_type(item, '$.order_qty') LIKE '%INT'
        THEN try_cast(item ->> '$.order_qty' AS BIGINT) END,
    product_id := CASE WHEN json_type(item, '$.product_id') LIKE '%INT'
        THEN try_cast(item ->> '$.product_id' AS BIGINT) END,
    product_code := CASE WHEN json_type(item, '$.product_code') = 'VARCHAR' THEN item ->> '$.product_code' END,
    product_name := CASE WHEN json_type(item, '$.product_name') = 'VARCHAR' THEN item ->> '$.product_name' END,
    currency_symbol := CASE WHEN json_type(item, '$.currency_symbol') = 'VARCHAR' THEN item ->> '$.currency_symbol' END,
    currency_code := CASE WHEN json_type(item, '$.currency_code') = 'VARCHAR' THEN item ->> '$.currency_code' END,
    unit_price := try_cast((item -> '$.unit_price')::VARCHAR || '' AS DOUBLE),
    line_price := try_cast((item -> '$.line_price')::VARCHAR || '' AS DOUBLE))
