SELECT source, region, count(*) AS observations, count(*) - count(video_id) AS null_video_ids,
    count(*) - count(title) AS null_titles, count(*) - count(channel_title) AS null_channels,
    count(*) - count(views) AS null_views, count(*) FILTER (views < 0) AS negative_views,
    null_video_ids + negative_views > 0 AS warn
FROM {{typed_observations}}
GROUP BY source, region
