WITH earlier AS (
    SELECT *
    FROM stored_statistics
    WHERE _processed_at < TIMESTAMPTZ '2024-03-09 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY video_id, region, trending_date ORDER BY _processed_at DESC
    ) = 1
)
SELECT video_id, region, trending_date,
    if(o._processed_at IS NULL, 'insert', 'update') AS change_type,
    if(o._processed_at IS NULL, [], list_sort(list_distinct([
        if(o.title IS DISTINCT FROM n.title, 'title', NULL),
        if(o.channel_title IS DISTINCT FROM n.channel_title, 'channel_title', NULL),
        if(o.category_id IS DISTINCT FROM n.category_id, 'category_id', NULL),
        if(o.views IS DISTINCT FROM n.views, 'views', NULL),
        if(o.likes IS DISTINCT FROM n.likes, 'likes', NULL),
        if(o.dislikes IS DISTINCT FROM n.dislikes, 'dislikes', NULL),
        if(o.comment_count IS DISTINCT FROM n.comment_count, 'comment_count', NULL)
    ]))) AS changed_columns,
    o.views AS old_views, n.views AS new_views
FROM {{current_rows}} n
LEFT JOIN earlier o USING (video_id, region, trending_date)
WHERE change_type = 'insert' OR len(changed_columns) > 0
