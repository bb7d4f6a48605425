WITH subtype AS (
    SELECT option_id, rundate, unnest(subtypes) AS subtype, generate_subscripts(subtypes, 1)::INT AS subtype_position
    FROM (SELECT *, $json_body -> '$.data.processing_time.subtypes[*]' AS subtypes FROM $latest_payloads)),
entry AS (
    SELECT option_id, rundate, subtype_position, unnest(entries) AS entry,
           generate_subscripts(entries, 1)::INT AS range_position
    FROM (SELECT *, subtype -> '$.range[*]' AS entries FROM subtype))
SELECT option_id, rundate, subtype_position, range_position, $amount AS amount,
       CASE WHEN json_type(entry, '$.unit') = 'VARCHAR' THEN entry ->> '$.unit' END AS unit, entry
FROM entry
