WITH totals AS (
    SELECT region, date_trunc('week', trending_date)::DATE AS week_start, channel_title,
        sum(views)::BIGINT AS total_views
    FROM {{current_rows}}
    WHERE channel_title IS NOT NULL
    GROUP BY ALL
),
ranks AS (
    SELECT *, row_number() OVER (
        PARTITION BY region, week_start ORDER BY total_views DESC, channel_title
    )::INT AS week_rank
    FROM totals
),
week_before AS (
    SELECT region, week_start + 7 AS week_start, channel_title, week_rank AS previous_rank FROM ranks
)
SELECT *, previous_rank - week_rank AS climb,
    CASE WHEN week_start = min(week_start) OVER (PARTITION BY region, channel_title) THEN 'new'
        WHEN climb IS NULL THEN 'back' WHEN climb > 0 THEN 'up' WHEN climb < 0 THEN 'down'
        ELSE 'same' END AS movement
FROM ranks
LEFT JOIN week_before USING (region, week_start, channel_title)
