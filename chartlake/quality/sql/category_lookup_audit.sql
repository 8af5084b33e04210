WITH mentions AS (
    SELECT category_id, video_id FROM stored_statistics
    UNION ALL BY NAME
    SELECT TRY_CAST(regexp_extract(id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS category_id,
        snippet_title, region
    FROM stored_categories
)
SELECT category_id, list_sort(list_distinct(list(snippet_title))) AS titles,
    count(DISTINCT region) AS listed_regions, count(video_id) AS row_count,
    count(DISTINCT video_id) AS videos,
    CASE WHEN len(titles) = 0 THEN 'unnamed' WHEN len(titles) > 1 THEN 'conflicting'
        WHEN row_count = 0 THEN 'unused' ELSE 'ok' END AS status
FROM mentions
WHERE category_id IS NOT NULL
GROUP BY category_id
