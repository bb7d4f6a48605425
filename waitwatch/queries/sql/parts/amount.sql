-- The number in the range entry `entry`.
CASE WHEN json_type(entry, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       OR regexp_full_match(entry ->> '$.value', '-?([0-9]+\.?[0-9]*|\.[0-9]+)')
THEN try_cast(entry ->> '$.value' AS DOUBLE) END
