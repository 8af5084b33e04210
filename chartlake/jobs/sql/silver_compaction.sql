SELECT video_id, region, trending_date, title, channel_title, views, likes, dislikes, comment_count,
    _processed_at, _job_name, count(*) OVER same_key - 1 AS rows_removed
FROM stored_statistics
WINDOW same_key AS (PARTITION BY video_id, region, trending_date)
QUALIFY row_number() OVER (same_key ORDER BY _processed_at DESC) = 1
