-- Every entry of every readable category file, repeats included.
WITH listed AS (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM {{parsed_category_files}}
)
SELECT *, source_file AS _source_file, entry ->> '$.id' AS id, entry ->> '$.kind' AS kind,
    entry ->> '$.etag' AS etag, entry ->> '$.snippet.channelId' AS snippet_channel_id,
    entry ->> '$.snippet.title' AS snippet_title,
    CASE WHEN json_type(entry, '$.snippet.assignable') = 'BOOLEAN'
        THEN (entry ->> '$.snippet.assignable') = 'true' END AS snippet_assignable
FROM listed
