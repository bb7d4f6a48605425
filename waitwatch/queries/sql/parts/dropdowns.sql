-- Per page and dropdown, the markup inside each of its options.
SELECT seq, dropdown, regexp_extract_all(
    regexp_extract(
        regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>', '', 'g'),
        '(?s)<(?i:select)(?:\s[^>]*)?\s(?i:id)\s*=\s*["'']' || dropdown || '["''][^>]*>(.*?)</(?i:select)>', 1),
    '(?is)<option(?:\s[^>]*)?>(.*?)</option>', 1) AS options
FROM (SELECT DISTINCT seq, html, unnest(['selectForm', 'selectFormCategory', 'selectOfficeOrCenter']) AS dropdown
      FROM option_pages)
