SELECT response_id, video_id, region, polled_at, position AS chart_position,
    lag(position) OVER course AS previous_position, previous_position - position AS climb, views,
    (views - lag(views) OVER course)
        / nullif((epoch_us(polled_at) - epoch_us(lag(polled_at) OVER course)) / 3.6e9, 0)
        AS views_per_hour
FROM {{sightings}}
WINDOW course AS (PARTITION BY video_id, region ORDER BY polled_at, response_id)
