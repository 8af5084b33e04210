WITH gold AS (
    SELECT 'trending_analytics' AS table_name, region, total_views, NULL AS category_name
    FROM {{gold_trending_analytics}}
    UNION ALL
    SELECT 'channel_analytics', region, total_views, NULL FROM {{gold_channel_analytics}}
    UNION ALL
    SELECT 'category_analytics', region, total_views, category_name FROM {{gold_category_analytics}}
)
SELECT with_names, table_name, region, count(*) AS row_count,
    sum(total_views)::BIGINT AS total_views,
    sum(if(category_name = 'Unknown' OR NOT with_names, total_views, 0))
        FILTER (table_name = 'category_analytics')::BIGINT AS unknown_views
FROM (SELECT *, unnest([true, false]) AS with_names FROM gold)
GROUP BY ALL
