WITH debuts AS (
    SELECT region, category_id, (trending_date - published_at::DATE)::INT AS waited
    FROM {{published_rows}}
    QUALIFY trending_date = min(trending_date) OVER (PARTITION BY video_id, region)
)
SELECT region, category_id, count(*) AS videos, avg(waited) AS mean_days,
    list(waited ORDER BY waited)[(count(*) + 1) // 2] AS median_days,
    list(waited ORDER BY waited)[(9 * count(*) + 9) // 10] AS p90_days, max(waited) AS max_days
FROM debuts
WHERE waited IS NOT NULL
GROUP BY ALL
