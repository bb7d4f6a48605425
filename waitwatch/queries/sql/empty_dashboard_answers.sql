-- DuckDB maps one character to one character, so the sharp s is spelled out first.
WITH blank AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS blank),
label AS (
    SELECT form_key, trim(form_key, blank) AS bare, upper(replace(bare, 'ß', 'ss')) AS capitals,
           CASE WHEN contains(form_key, ' | ')
                THEN upper(replace(trim(split_part(form_key, ' | ', 1), blank), 'ß', 'ss')) END AS code
    FROM (SELECT form_key FROM form_options UNION SELECT form_key FROM observations), blank),
unanswered AS (
    SELECT DISTINCT request_id, form_names, nullif(trim(form_names, blank), '') AS asked
    FROM dashboard_requests, blank
    WHERE route = '/results'
      AND NOT EXISTS (FROM observations WHERE form_key = form_names AND written_at <= requested_at)),
tested AS (
    SELECT request_id, form_key,
           CASE WHEN form_names = form_key THEN 1 WHEN asked = bare THEN 2
                WHEN upper(replace(asked, 'ß', 'ss')) = capitals THEN 3
                WHEN upper(replace(asked, 'ß', 'ss')) = code THEN 4 END AS test
    FROM unanswered, label WHERE asked IS NOT NULL QUALIFY test = min(test) OVER (PARTITION BY request_id)),
best AS (SELECT request_id, test, list(form_key ORDER BY form_key) AS forms FROM tested GROUP BY 1, 2)
SELECT request_id, form_names,
       CASE WHEN asked IS NULL THEN 'no_form'
            ELSE coalesce(['no_rows_yet', 'padding', 'wrong_case', 'code_only'][test], 'unknown_form') END AS reason,
       coalesce(forms, []) AS matching_forms
FROM unanswered LEFT JOIN best USING (request_id)
