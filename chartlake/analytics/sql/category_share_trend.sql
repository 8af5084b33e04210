WITH days AS (
    SELECT region, category_id, trending_date, sum(views)::BIGINT AS day_views
    FROM {{current_rows}}
    WHERE views BETWEEN 0 AND 50000000000
    GROUP BY ALL
),
fortnights AS (
    SELECT d.*, d.trending_date - e.trending_date < 7 AS is_recent, e.day_views AS all_views,
        if(e.category_id IS NOT DISTINCT FROM d.category_id, e.day_views, 0) AS own_views
    FROM days d
    JOIN days e ON e.region = d.region AND d.trending_date - e.trending_date BETWEEN 0 AND 13
)
SELECT region, category_id, trending_date, coalesce(category_name, 'Unknown') AS category_name,
    day_views, sum(own_views) FILTER (is_recent)::BIGINT AS week_views,
    100::DOUBLE * week_views / nullif(sum(all_views) FILTER (is_recent), 0) AS share_pct,
    100 * sum(own_views) FILTER (NOT is_recent) / nullif(sum(all_views) FILTER (NOT is_recent), 0)
        AS previous_share_pct
FROM fortnights
LEFT JOIN {{category_lookup}} USING (category_id)
GROUP BY 1, 2, 3, 4, 5
