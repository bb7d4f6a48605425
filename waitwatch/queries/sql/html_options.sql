SELECT * FROM $page_options WHERE entry_position > 0
