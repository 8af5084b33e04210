SELECT region, tag, count(*) AS appearances, count(DISTINCT video_id) AS videos,
    count(DISTINCT channel_title) AS channels, sum(views) FILTER (place = 1)::BIGINT AS peak_views,
    min(trending_date) AS first_day, max(trending_date) AS last_day
FROM (
    SELECT *, row_number() OVER (PARTITION BY region, tag, video_id ORDER BY views DESC) AS place
    FROM {{tagged_rows}}
)
GROUP BY ALL
