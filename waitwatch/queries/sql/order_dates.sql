SELECT partition_key, id, days[1] AS order_date, days[2] AS due_date, days[3] AS shipped_date,
       (days[3] - days[1])::INT AS days_to_ship, days[3] > days[2] AS shipped_late
FROM (SELECT partition_key, id, list_transform([order_date, due_date, shipped_date], lambda text: CASE
          WHEN regexp_full_match(
              text, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) +[A-Z][a-z]{2} +\d\d? +([01]\d|2[0-3]):[0-5]\d:[0-5]\d +\d{4}')
           AND text NOT LIKE '%0000'
          THEN try_strptime(regexp_replace(text[5:], ' +', ' ', 'g'), '%b %d %H:%M:%S %Y')::DATE END) AS days
      FROM order_store)
