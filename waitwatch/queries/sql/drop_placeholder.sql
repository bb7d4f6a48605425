SELECT seq, dropdown, any_value(label) FILTER (entry_position = 0) AS placeholder,
       CASE WHEN any_value(options) IS NOT NULL
            THEN coalesce(list(label ORDER BY entry_position) FILTER (entry_position > 0), []) END AS entries
FROM $dropdowns LEFT JOIN $page_options USING (seq, dropdown)
GROUP BY seq, dropdown
