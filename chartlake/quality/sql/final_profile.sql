SELECT region, count(*) - count(video_id) AS null_ids, count(*) - count(trending_date) AS null_dates,
    count(*) FILTER (views < 0) AS negative_views, count(*) FILTER (copy_no = 2) AS repeated_keys
FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, region, trending_date) AS copy_no
    FROM stored_statistics
)
GROUP BY region
