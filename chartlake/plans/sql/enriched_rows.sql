-- Every stored row with its ratios and its category's name.
SELECT stored_statistics.*, coalesce(category_name, 'Unknown') AS category_name,
    if(views > 0, round(100::DOUBLE * likes / views, 4), 0) AS like_ratio,
    if(views > 0, round(100 * (likes::DOUBLE + dislikes + comment_count) / views, 4), 0)
        AS engagement_rate
FROM stored_statistics
LEFT JOIN {{category_lookup}} USING (category_id)
