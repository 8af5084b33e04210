WITH counted AS (
    SELECT file_id, count(*) AS entry_count, count(DISTINCT [id]) AS ids,
        count(id) AS given_ids, count(snippet_title) AS given_titles
    FROM {{category_entries}}
    GROUP BY file_id
)
SELECT file_id, source_file, region,
    CASE WHEN entries IS NULL THEN 'unreadable' WHEN len(entries) = 0 THEN 'empty'
        ELSE 'processed' END AS status,
    coalesce(ids, 0) AS row_count, coalesce(entry_count - ids, 0) AS duplicates_removed,
    if(given_ids = 0, ['id'], []) || if(given_titles = 0, ['snippet.title'], []) AS missing_columns
FROM {{parsed_category_files}}
LEFT JOIN counted USING (file_id)
