SELECT string_split(result_text, ' ')[1] AS token, count(*) AS pages,
       regexp_full_match(token, '[0-9]*\.?[0-9]*') AND token NOT IN ('', '.') AS is_numeric
FROM $result_texts GROUP BY token
