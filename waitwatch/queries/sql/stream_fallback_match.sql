SELECT DISTINCT a.seq AS api_seq, p.seq AS page_seq, a.option_id, a.rundate
FROM api_payloads a LEFT JOIN result_pages p
  ON p.option_id = a.option_id AND p.rundate = a.rundate AND p.html IS NOT NULL
 AND p.fetched_at BETWEEN a.fetched_at - INTERVAL 6 HOURS AND a.fetched_at + INTERVAL 6 HOURS
WHERE a.body IS NULL
