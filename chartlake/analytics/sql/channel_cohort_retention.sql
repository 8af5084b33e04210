WITH weeks AS (
    SELECT region, channel_title, date_trunc('week', trending_date)::DATE AS monday,
        min(monday) OVER (PARTITION BY region, channel_title) AS cohort_week
    FROM stored_statistics
    WHERE trending_date IS NOT NULL AND channel_title IS NOT NULL
),
sizes AS (
    SELECT region, cohort_week, count(DISTINCT channel_title) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT region, cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_later, cohort_size,
    count(DISTINCT channel_title) AS active_channels,
    100 * active_channels / cohort_size AS retention_pct
FROM weeks
JOIN sizes USING (region, cohort_week)
GROUP BY 1, 2, 3, 4
