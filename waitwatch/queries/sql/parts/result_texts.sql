-- Each page's result text. The element ends at the first token after which its own kind of tag is balanced.
WITH page AS (
    SELECT DISTINCT seq, option_id, rundate, fetched_at, regexp_extract(
        regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>', '', 'g'),
        '(?s)<\w+(?:\s[^>]*)?\s(?i:class)\s*=\s*["''](?:[^"'']*\s)?range(?:\s[^"'']*)?["''].*') AS rest
    FROM result_pages),
token AS (
    SELECT seq, name, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position
    FROM (SELECT seq, lower(regexp_extract(rest, '^<(\w+)', 1)) AS name,
                 regexp_extract_all(rest, '</?[A-Za-z][^>]*>|[^<]+|<') AS tokens FROM page)),
nested AS (
    SELECT *, lower(regexp_extract(token, '^<(/?\w+)', 1)) AS tag,
           sum(CASE tag WHEN name THEN 1 WHEN '/' || name THEN -1 END)
               OVER (PARTITION BY seq ORDER BY position) AS depth
    FROM token),
element AS (
    SELECT seq, string_agg(CASE WHEN tag = '' THEN token WHEN ltrim(tag, '/') IN ('br', 'div', 'p')
           THEN ' ' ELSE '' END,
                           '' ORDER BY position) AS text
    FROM (SELECT * FROM nested QUALIFY min(depth) OVER (PARTITION BY seq ORDER BY position) > 0)
    GROUP BY seq)
SELECT seq, option_id, rundate, fetched_at,
       trim(regexp_replace($decoded_text, '[ \t\n\f\r\x{A0}]+', ' ', 'g'), ' ') AS result_text
FROM page LEFT JOIN element USING (seq)
