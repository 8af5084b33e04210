SELECT region, trending_date, count(*) AS row_count,
    100 * (count(*) - count(title)) / count(*) AS null_title_pct,
    100 * (count(*) - count(channel_title)) / count(*) AS null_channel_pct,
    count(*) FILTER (views < 0) AS negative_views,
    count(*) FILTER (views > 50000000000) AS extreme_views,
    count(*) FILTER (copy_no = 2) AS duplicate_keys,
    if(duplicate_keys > 0, ['duplicate_key'], [])
        || if(trending_date IS NULL, ['null_date'], [])
        || if(null_title_pct > 5 OR null_channel_pct > 5, ['null_pct'], [])
        || if(row_count < 10, ['row_count'], [])
        || if(negative_views + extreme_views > 0, ['value_range'], []) AS failed_checks,
    len(failed_checks) = 0 AS passed
FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, region, trending_date) AS copy_no
    FROM stored_statistics
)
GROUP BY region, trending_date
