SELECT option_id, strftime(gather_date, '%Y-%m-%d') AS gather_day,
       strftime(gather_date, '%Y-%m-%dT%H:%M:%S') AS gather_time
FROM form_options
