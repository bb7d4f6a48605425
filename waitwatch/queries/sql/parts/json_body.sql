-- The column `body` as JSON. DuckDB also takes trailing commas, NaN and Infinity, which JSON does not.
CASE WHEN json_valid(body)
      AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
THEN body::JSON END
