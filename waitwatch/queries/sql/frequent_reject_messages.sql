SELECT regexp_replace(form_result_msg, '[0-9]+', '#', 'g') AS pattern, count(*) AS estimated_rows,
       (sum(count(*)) OVER ())::BIGINT AS total_rejects
FROM observations WHERE form_result_msg IS NOT NULL GROUP BY 1
QUALIFY estimated_rows >= 0.004::DOUBLE * total_rejects
