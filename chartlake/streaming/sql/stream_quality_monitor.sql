SELECT region, timezone('UTC', arrived_at)::DATE AS arrival_date, count(*) AS row_count,
    count(*) - count(video_id) AS null_video_ids, count(*) - count(title) AS null_titles,
    count(*) - count(channel_title) AS null_channels, count(*) - count(views) AS null_views,
    count(*) - count(trending_date) AS invalid_dates,
    count(*) FILTER (views NOT BETWEEN 0 AND 50000000000) AS out_of_range,
    row_count < 10 OR invalid_dates + out_of_range > 0
        OR 20 * greatest(null_video_ids, null_titles, null_channels, null_views) > row_count AS alert
FROM {{typed_observations}}
WHERE source = 'flat'
GROUP BY 1, 2
