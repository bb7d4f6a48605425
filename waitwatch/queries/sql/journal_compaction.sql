WITH judged AS (
    SELECT seq, partition_key, id,
           partition_key IS NOT NULL AND id IS NOT NULL
           AND max(requested_at) OVER (PARTITION BY partition_key, id ORDER BY seq) < '2024-05-15' AS folded
    FROM $requests),
folds AS (SELECT partition_key, id, max(seq) AS seq, count(*) AS request_count FROM judged WHERE folded GROUP BY ALL)
SELECT f.seq, f.partition_key, f.id, 'snapshot' AS entry_kind, request_count, doc IS NOT NULL AS present, doc.*
FROM folds f LEFT JOIN $walked_requests w
    ON w.partition_key = f.partition_key AND w.id = f.id AND coalesce(w.seq, f.seq) <= f.seq
QUALIFY row_number() OVER (PARTITION BY f.seq ORDER BY step DESC) = 1
UNION ALL BY NAME
SELECT seq, partition_key, id, 'request' AS entry_kind, 1 AS request_count FROM judged WHERE NOT folded
