SELECT rundate, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id FROM observations GROUP BY rundate
