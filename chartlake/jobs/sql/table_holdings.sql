SELECT table_name, region, count(*) AS row_count, sum(total_views)::BIGINT AS views
FROM (
    SELECT table_name, region, total_views FROM {{gold_tables}}
    UNION ALL SELECT 'statistics', region, views FROM stored_statistics
)
GROUP BY ALL
