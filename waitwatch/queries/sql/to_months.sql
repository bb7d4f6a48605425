WITH judged AS (
    SELECT *, coalesce(unit IN ('Weeks', 'Days'), false) AS converted,
           json_exists(entry, '$.unit') AND CASE json_type(entry, '$.value')
               WHEN 'NULL' THEN NOT converted
               WHEN 'VARCHAR' THEN amount IS NOT NULL AND NOT (converted AND contains(entry ->> '$.value', '.'))
               ELSE amount IS NOT NULL END AS accepted
    FROM $range_entries)
SELECT * EXCLUDE (entry, converted, accepted),
       CASE WHEN accepted THEN CASE unit WHEN 'Weeks' THEN trunc(amount) * 7 / 30
                                         WHEN 'Days' THEN trunc(amount) / 30 ELSE amount END END AS time_val,
       CASE WHEN accepted THEN CASE WHEN converted THEN 'Months' ELSE entry ->> '$.unit' END END AS time_units
FROM judged
