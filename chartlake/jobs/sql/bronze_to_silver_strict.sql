WITH taken AS (
    SELECT region, count(*) AS rows_read,
        count(video_id) FILTER (trending_date IS NULL) AS invalid_dates
    FROM {{typed_observations}}
    GROUP BY region
),
won AS (
    SELECT region, count(*) AS winners, count(*) FILTER (views < 0) AS negative, sum(views) AS views
    FROM {{winning_observations}}
    GROUP BY region
)
SELECT region, rows_read, invalid_dates, coalesce(negative, 0) AS negative_views,
    CASE WHEN invalid_dates > 0 THEN 'invalid_dates' WHEN negative > 0 THEN 'negative_views'
        ELSE 'published' END AS outcome,
    if(outcome = 'published', coalesce(winners, 0), 0) AS rows_written,
    if(outcome = 'published', coalesce(views, 0), 0)::BIGINT AS views_written
FROM taken
LEFT JOIN won USING (region)
