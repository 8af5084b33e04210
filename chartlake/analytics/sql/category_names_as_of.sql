WITH lists AS (
    SELECT lower(trim(folder_region, ' ')) AS region, arrived_at, max(file_id) AS file_id
    FROM {{parsed_category_files}}
    WHERE is_list AND len(entries) > 0
    GROUP BY ALL
),
titles AS (
    SELECT file_id, TRY_CAST(regexp_extract(id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS category_id,
        last(snippet_title ORDER BY position) AS category_name
    FROM {{category_entries}}
    GROUP BY ALL
)
SELECT response_id, video_id, seen.region, polled_at, category_id, file_id,
    coalesce(category_name, 'Unknown') AS category_name
FROM {{sightings}} seen
ASOF LEFT JOIN lists ON seen.region = lists.region AND polled_at >= arrived_at
LEFT JOIN titles USING (file_id, category_id)
