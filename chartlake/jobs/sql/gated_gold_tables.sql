-- The three Gold tables over freshly loaded Silver, as one list of rows; none if the gate fails.
WITH silver AS {{silver_statistics}},
stored_categories AS {{stream_reference_refresh}},
stored_statistics AS (
    SELECT * EXCLUDE (like_ratio, engagement_rate)
    FROM silver
    WHERE (
        SELECT count(*) >= 10 AND max(views) <= 50000000000
            AND 100 * least(count(title), count(channel_title)) >= 95 * count(*)
        FROM silver
    )
)
SELECT table_name, region, trending_date, category_id, channel_title, category_name, categories,
    total_videos, video_count, total_views, avg_engagement_rate, unique_channels, view_share_pct,
    rank_in_region
FROM {{gold_tables}}
