SELECT video_id, region, trending_date, count(*) AS row_count, count(DISTINCT _processed_at) AS runs,
    min(_processed_at) AS first_run, max(_processed_at) AS last_run,
    count(DISTINCT (views, likes, dislikes, comment_count)) > 1 AS conflicting,
    (sum(views) - arg_max(views, _processed_at))::BIGINT AS excess_views
FROM stored_statistics
GROUP BY ALL
HAVING count(*) > 1
