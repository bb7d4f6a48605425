-- The observation for each row of a relation `responses` that has a `body`.
WITH picked AS (
    SELECT *, $json_body -> '$.data.processing_time.subtypes[0]' AS subtype,
           subtype ->> '$.range[1].unit' AS unit, subtype ->> '$.range[1].value' AS value,
           json_type(subtype, '$.range[1].value') AS value_type,
           coalesce(unit IN ('Weeks', 'Days'), false) AS converted, try_cast(value AS DOUBLE) AS n
    FROM responses JOIN form_options USING (option_id)),
judged AS (
    SELECT *, coalesce(
        json_exists(subtype, '$.publication_date') AND json_exists(subtype, '$.service_request_date')
        AND json_exists(subtype, '$.range[1].unit')
        AND CASE WHEN value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN true
                 WHEN value_type = 'NULL' THEN NOT converted
                 WHEN value_type = 'VARCHAR' THEN regexp_full_match(
                     value, CASE WHEN converted THEN '-?[0-9]+' ELSE '-?([0-9]+\.?[0-9]*|\.[0-9]+)' END) END,
        false) AS accepted
    FROM picked)
SELECT $id AS id, rundate, form_key, category_key, office_key,
       subtype ->> '$.publication_date' AS publication_date,
       subtype ->> '$.service_request_date' AS service_request_date,
       CASE WHEN NOT accepted THEN NULL WHEN unit = 'Weeks' THEN trunc(n) * 7 / 30
            WHEN unit = 'Days' THEN trunc(n) / 30 ELSE n END AS time_val,
       CASE WHEN NOT accepted THEN NULL WHEN converted THEN 'Months' ELSE unit END AS time_units,
       CASE WHEN NOT accepted THEN 'Something happened' END AS form_result_msg,
       fetched_at AS written_at, 'api' AS source, seq
FROM judged
