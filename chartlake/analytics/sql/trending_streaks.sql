WITH steps AS (
    SELECT *, trending_date - 1
        - lag(trending_date) OVER (PARTITION BY video_id, region ORDER BY trending_date) AS away
    FROM {{current_rows}}
),
numbered AS (
    SELECT *, count(*) FILTER (away IS DISTINCT FROM 0)
        OVER (PARTITION BY video_id, region ORDER BY trending_date)::INT AS streak_no
    FROM steps
)
SELECT video_id, region, streak_no, min(trending_date) AS start_day, max(trending_date) AS end_day,
    count(*)::INT AS streak_days, nullif(max(away), 0)::INT AS days_away,
    arg_max(views, trending_date) - arg_min(views, trending_date) AS view_gain
FROM numbered
GROUP BY ALL
