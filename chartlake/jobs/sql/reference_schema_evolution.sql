WITH RECURSIVE objects AS (
    SELECT file_id, arrived_at, position, entry
    FROM {{category_entries}}
    WHERE json_type(entry) = 'OBJECT'
),
fields AS (
    SELECT file_id, arrived_at, position, NULL::VARCHAR AS column_name, entry AS content
    FROM objects
    UNION ALL
    SELECT file_id, arrived_at, position, concat_ws('_', column_name, member.key), member.value
    FROM (
        SELECT *, unnest(map_entries(content::MAP(VARCHAR, JSON))) AS member
        FROM fields
        WHERE json_type(content) = 'OBJECT'
    )
)
SELECT column_name, count(DISTINCT (file_id, position)) AS entries, count(DISTINCT file_id) AS files,
    min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
    100::DOUBLE * entries / (SELECT count(*) FROM objects) AS fill_pct
FROM fields
WHERE json_type(content) NOT IN ('OBJECT', 'NULL')
GROUP BY column_name
