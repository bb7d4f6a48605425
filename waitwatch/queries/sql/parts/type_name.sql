-- The JSON name for DuckDB's name in the column `kind`.
CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END
