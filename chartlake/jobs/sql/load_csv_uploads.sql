SELECT object_key, region,
    f[1] AS video_id, f[2] AS trending_date, f[3] AS title, f[4] AS channel_title,
    f[5] AS category_id, f[6] AS publish_time, f[7] AS tags, f[8] AS views, f[9] AS likes,
    f[10] AS dislikes, f[11] AS comment_count, f[12] AS thumbnail_link, f[13] AS comments_disabled,
    f[14] AS ratings_disabled, f[15] AS video_error_or_removed, f[16] AS description
FROM {{export_records}}
WHERE len(f) = 16
