WITH videos AS (
    SELECT min(published_at) AS published_at, max(views) AS peak,
        count(DISTINCT trending_date) AS chart_days
    FROM {{published_rows}}
    GROUP BY video_id
)
SELECT isodow(published_at)::INT AS publish_weekday, hour(published_at)::INT AS publish_hour,
    count(*) AS videos, median(peak) AS median_peak_views, avg(chart_days) AS avg_days_trending
FROM videos
WHERE published_at IS NOT NULL
GROUP BY ALL
