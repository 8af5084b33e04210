WITH volumes AS (
    SELECT region, trending_date, count(*) AS volume
    FROM stored_statistics
    WHERE trending_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT region, unnest((
        SELECT generate_series(min(trending_date), max(trending_date), INTERVAL 1 DAY) FROM volumes
    ))::DATE AS trending_date
    FROM (SELECT DISTINCT region FROM volumes)
)
SELECT region, trending_date, coalesce(volume, 0) AS row_count,
    if(count(*) OVER past = 7, median(coalesce(volume, 0)) OVER past, NULL)::BIGINT AS baseline,
    CASE WHEN coalesce(baseline, 0) = 0 THEN 'no_baseline' WHEN row_count = 0 THEN 'missing'
        WHEN row_count < 0.5 * baseline THEN 'low' WHEN row_count > 1.5 * baseline THEN 'high'
        ELSE 'normal' END AS status
FROM calendar
LEFT JOIN volumes USING (region, trending_date)
WINDOW past AS (PARTITION BY region ORDER BY trending_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
