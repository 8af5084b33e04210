WITH sound AS (SELECT * FROM {{current_rows}} WHERE views BETWEEN 0 AND 50000000000),
owners AS (
    SELECT video_id, first(channel_title ORDER BY trending_date DESC, region) AS channel_title
    FROM sound
    WHERE channel_title IS NOT NULL
    GROUP BY video_id
),
marked AS (
    SELECT video_id, region, views,
        row_number() OVER (PARTITION BY video_id ORDER BY views DESC) = 1 AS is_peak
    FROM sound
)
SELECT channel_title, count(DISTINCT video_id) AS videos, count(DISTINCT region) AS regions,
    sum(views) FILTER (is_peak)::BIGINT AS net_views, sum(views)::BIGINT AS gross_views,
    gross_views / nullif(net_views, 0) AS overcount,
    row_number() OVER (ORDER BY net_views DESC, channel_title) AS world_rank
FROM marked
JOIN owners USING (video_id)
GROUP BY channel_title
