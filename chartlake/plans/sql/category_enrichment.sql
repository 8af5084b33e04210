SELECT video_id, region, trending_date, _processed_at, category_id, category_name, views
FROM {{enriched_rows}}
