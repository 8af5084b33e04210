SELECT region, trending_date,
    row_number() OVER (chart ORDER BY views DESC, video_id)::INT AS view_rank,
    video_id, title, channel_title, coalesce(category_name, 'Unknown') AS category_name, views,
    100::DOUBLE * views / nullif(sum(views) OVER chart, 0) AS share_pct
FROM {{current_rows}}
LEFT JOIN {{category_lookup}} USING (category_id)
WINDOW chart AS (PARTITION BY region, trending_date)
QUALIFY view_rank <= 10
