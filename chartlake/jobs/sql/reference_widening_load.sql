WITH RECURSIVE loaded AS (
    SELECT *
    FROM {{category_entries}}
    WHERE file_id IN (SELECT file_id FROM {{stream_reference_refresh}})
    QUALIFY position = max(position) OVER (PARTITION BY file_id, id)
),
fields AS (
    SELECT file_id, position, NULL::VARCHAR AS column_name, entry AS content FROM loaded
    UNION ALL
    SELECT file_id, position, concat_ws('_', column_name, member.key), member.value
    FROM (
        SELECT *, unnest(map_entries(content::MAP(VARCHAR, JSON))) AS member
        FROM fields
        WHERE json_type(content) = 'OBJECT'
    )
),
further AS (
    SELECT file_id, position, column_name, content ->> '$' AS column_value
    FROM fields
    WHERE json_type(content) NOT IN ('OBJECT', 'NULL') AND column_name NOT IN (
        'region', 'id', 'kind', 'etag', 'snippet_channelId', 'snippet_channel_id', 'snippet_title',
        'snippet_assignable', '_source_file', '_ingestion_timestamp'
    )
)
SELECT region, id, snippet_title, _source_file, column_name, column_value
FROM loaded LEFT JOIN further USING (file_id, position)
UNION ALL
SELECT region, id, snippet_title, _source_file, NULL, NULL
FROM stored_categories
WHERE region NOT IN (SELECT region FROM loaded)
