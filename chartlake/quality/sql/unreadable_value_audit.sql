WITH cells AS (
    SELECT 'flat' AS source,
        unnest(['category_id', 'views', 'likes', 'dislikes', 'comment_count', 'comments_disabled',
            'ratings_disabled', 'video_error_or_removed']) AS column_name,
        unnest([category_id, views, likes, dislikes, comment_count, comments_disabled,
            ratings_disabled, video_error_or_removed]) AS cell
    FROM raw_statistics
    UNION ALL
    SELECT 'nested', unnest(['category_id', 'views', 'likes', 'comment_count']),
        unnest([item.snippet.categoryId, item.statistics.viewCount, item.statistics.likeCount,
            item.statistics.commentCount])
    FROM (SELECT unnest(items) AS item FROM raw_responses)
),
judged AS (
    SELECT *, count(*) OVER (PARTITION BY source, column_name, cell) AS uses,
        CASE WHEN column_name IN ('comments_disabled', 'ratings_disabled', 'video_error_or_removed')
            THEN regexp_full_match(lower(cell), ' *(true|t|yes|y|1|false|f|no|n|0) *')
            ELSE regexp_full_match(cell, ' *[+-]?[0-9]+ *') AND TRY_CAST(cell AS BIGINT) IS NOT NULL
        END AS is_readable
    FROM cells
)
SELECT source, column_name, count(cell) FILTER (is_readable) AS readable,
    count(*) - count(cell) AS missing, count(cell) FILTER (NOT is_readable) AS unreadable,
    first(cell ORDER BY uses DESC, cell) FILTER (cell IS NOT NULL AND NOT is_readable)
        AS commonest_unreadable
FROM judged
GROUP BY ALL
