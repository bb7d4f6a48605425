WITH RECURSIVE link AS (
    SELECT DISTINCT a.office_key, b.office_key AS peer
    FROM form_options a JOIN form_options b USING (form_key, category_key)),
reached AS (
    SELECT office_key, office_key AS origin FROM form_options
    UNION
    SELECT peer, origin FROM reached JOIN link USING (office_key) WHERE origin < peer)
SELECT office_key, min(origin) AS group_key, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY office_key
