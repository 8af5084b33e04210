SELECT CASE WHEN arrived_at < TIMESTAMPTZ '2024-04-20 00:00:00+00' THEN 1
        WHEN arrived_at < TIMESTAMPTZ '2024-04-26 00:00:00+00' THEN 2 ELSE 3 END AS run_no,
    video_id, region, trending_date, channel_title, views, likes, dislikes, comment_count,
    engagement_rate
FROM {{cleaned_observations}}
WHERE trending_date IS NOT NULL
QUALIFY views >= 0 AND row_number() OVER (
    PARTITION BY run_no, video_id, region, trending_date ORDER BY standing DESC
) = 1
