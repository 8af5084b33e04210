WITH subjects AS (
    SELECT region, count(DISTINCT trending_date) AS duration_days,
        max(trending_date) = (SELECT max(trending_date) FROM stored_statistics) AS is_open
    FROM stored_statistics
    WHERE trending_date IS NOT NULL
    GROUP BY video_id, region
),
durations AS (
    SELECT region, duration_days,
        sum(count(*)) OVER (PARTITION BY region ORDER BY duration_days DESC)::BIGINT AS at_risk,
        count(*) FILTER (NOT is_open) AS ended, count(*) FILTER (is_open) AS censored
    FROM subjects
    GROUP BY region, duration_days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY region ORDER BY duration_days) AS survival
FROM durations
