WITH batch AS {{silver_statistics}}, target AS {{current_rows}}
SELECT video_id, region, trending_date, b.title, b.channel_title, b.category_id, b.views, b.likes,
    b.dislikes, b.comment_count, if(t._processed_at IS NULL, 'inserted', 'updated') AS merge_action
FROM batch b
LEFT JOIN target t USING (video_id, region, trending_date)
UNION ALL
SELECT video_id, region, trending_date, title, channel_title, category_id, views, likes, dislikes,
    comment_count, 'kept'
FROM target
ANTI JOIN batch USING (video_id, region, trending_date)
