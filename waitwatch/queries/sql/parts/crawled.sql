-- Every path from a start page to an office, numbered in page order.
WITH entry AS (
    SELECT * FROM (
        SELECT seq, crawl_id, form_key, category_key, fetched_at FROM option_pages
        QUALIFY row_number() OVER (PARTITION BY crawl_id, form_key, category_key ORDER BY seq DESC) = 1
    ) JOIN $page_options USING (seq)
    WHERE entry_position > 0)
SELECT f.crawl_id, f.entry_position AS form_position, c.entry_position AS category_position,
       o.entry_position AS office_position, f.label AS form_key, c.label AS category_key, o.label AS office_key,
       o.fetched_at AS gather_date,
       row_number() OVER (ORDER BY f.crawl_id, f.entry_position, c.entry_position, o.entry_position) AS option_id
FROM entry f
JOIN entry c ON c.crawl_id = f.crawl_id AND c.form_key = f.label
JOIN entry o ON o.crawl_id = f.crawl_id AND o.form_key = f.label AND o.category_key = c.label
WHERE f.dropdown = 'selectForm' AND f.form_key IS NULL AND f.category_key IS NULL
  AND c.dropdown = 'selectFormCategory' AND c.category_key IS NULL AND o.dropdown = 'selectOfficeOrCenter'
