SELECT 'trending_analytics' AS table_name, * FROM {{gold_trending_analytics}}
UNION ALL BY NAME SELECT 'channel_analytics' AS table_name, * FROM {{gold_channel_analytics}}
UNION ALL BY NAME SELECT 'category_analytics' AS table_name, * FROM {{gold_category_analytics}}
