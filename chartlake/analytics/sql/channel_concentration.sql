WITH totals AS (
    SELECT region, date_trunc('month', trending_date)::DATE AS month_start, channel_title,
        sum(views) AS views
    FROM {{current_rows}}
    WHERE channel_title IS NOT NULL AND views BETWEEN 1 AND 50000000000
    GROUP BY ALL
),
differences AS (
    SELECT region, month_start, sum(abs(a.views - b.views)) / 2 AS difference
    FROM totals a
    JOIN totals b USING (region, month_start)
    GROUP BY ALL
)
SELECT region, month_start, count(*) AS channels, sum(views)::BIGINT AS total_views,
    list_sum(list(views ORDER BY views DESC)[:10]) / sum(views) AS top10_share,
    sum(views * views) / (sum(views) * sum(views)) AS hhi,
    any_value(difference) / (count(*) * sum(views)) AS gini
FROM totals
JOIN differences USING (region, month_start)
GROUP BY ALL
