WITH versions AS (
    SELECT *, _processed_at >= TIMESTAMPTZ '2024-03-09 00:00:00+00' AS is_later FROM stored_statistics
),
videos AS (
    SELECT region, trending_date, bool_or(is_later) AS refreshed,
        arg_max(views, _processed_at) FILTER (NOT is_later) AS views
    FROM versions
    GROUP BY region, trending_date, video_id
),
days AS (
    SELECT region, trending_date, bool_or(refreshed) AS refreshed,
        sum(views)::BIGINT AS previous_views
    FROM videos
    GROUP BY ALL
)
SELECT * EXCLUDE (total_comments)
FROM {{stream_daily_trending}}
JOIN days USING (region, trending_date)
