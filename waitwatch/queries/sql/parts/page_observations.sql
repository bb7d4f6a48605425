WITH worded AS (
    SELECT *, coalesce(result_text, '') AS text, split_part(text, ' ', 2) AS unit,
           try_cast(split_part(text, ' ', 1) AS DOUBLE) AS n,
           regexp_full_match(text, CASE WHEN unit IN ('Weeks', 'Days') THEN '[0-9]+ \w+'
                                        ELSE '([0-9]+\.?[0-9]*|\.[0-9]+) [^ ]+' END) AS accepted
    FROM $result_texts JOIN form_options USING (option_id)
    QUALIFY row_number() OVER (PARTITION BY option_id, rundate ORDER BY seq DESC) = 1)
SELECT $id AS id, rundate, form_key, category_key, office_key,
       NULL::VARCHAR AS publication_date, NULL::VARCHAR AS service_request_date,
       CASE WHEN NOT accepted THEN NULL WHEN unit = 'Weeks' THEN n * 7 / 30 WHEN unit = 'Days'
           THEN n / 30 ELSE n END AS time_val,
       CASE WHEN NOT accepted THEN NULL WHEN unit IN ('Weeks', 'Days') THEN 'Months' ELSE unit END AS time_units,
       CASE WHEN NOT accepted THEN text END AS form_result_msg,
       fetched_at AS written_at, 'page' AS source, seq
FROM worded
