-- The observations that name a video, with counts filled, ratios, and a value that ranks them.
WITH filled AS (
    SELECT * REPLACE (
        coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
        coalesce(dislikes, 0) AS dislikes, coalesce(comment_count, 0) AS comment_count
    )
    FROM {{typed_observations}}
    WHERE video_id IS NOT NULL
)
SELECT *, (source = 'nested', observed_at, source_id, -position) AS standing,
    if(views > 0, round(100::DOUBLE * likes / views, 4), 0) AS like_ratio,
    if(views > 0, round(100 * (likes::DOUBLE + dislikes + comment_count) / views, 4), 0)
        AS engagement_rate
FROM filled
