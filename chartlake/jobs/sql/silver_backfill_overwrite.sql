WITH reload AS (
    SELECT region, trending_date, video_id, arg_max(views, standing) AS best_views, true AS reloaded
    FROM {{cleaned_observations}}
    WHERE source = 'flat' AND trending_date IS NOT NULL
    GROUP BY ALL
    HAVING best_views >= 0
),
afterwards AS (
    SELECT * FROM reload
    UNION ALL
    SELECT region, trending_date, video_id, views, false
    FROM stored_statistics
    ANTI JOIN reload USING (region, trending_date)
)
SELECT region, trending_date, count(*) AS row_count, count(DISTINCT video_id) AS videos,
    sum(best_views)::BIGINT AS total_views, reloaded
FROM afterwards
GROUP BY ALL
