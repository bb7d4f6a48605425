SELECT seq, $type_name AS value_type, $amount AS amount, entry ->> '$.unit' AS unit
FROM (SELECT DISTINCT seq, $json_body -> '$.data.processing_time.subtypes[0].range[1]' AS entry,
             json_type(entry, '$.value') AS kind
      FROM api_payloads)
