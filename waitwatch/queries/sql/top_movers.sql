WITH moved AS (
    SELECT form_key, category_key, office_key,
           arg_max(time_val, rundate) FILTER (rundate BETWEEN DATE '2024-03-24' AND DATE '2024-03-31') AS start_val,
           arg_max(time_val, rundate) FILTER (rundate BETWEEN DATE '2024-04-23' AND DATE '2024-04-30') AS end_val,
           end_val - start_val AS change_val
    FROM $points GROUP BY form_key, category_key, office_key)
SELECT CASE WHEN change_val > 0 THEN 'up' ELSE 'down' END AS direction,
       (row_number() OVER (PARTITION BY change_val > 0
                           ORDER BY abs(change_val) DESC, form_key, category_key, office_key))::INT AS mover_rank, *
FROM moved WHERE change_val <> 0 QUALIFY mover_rank <= 20
