SELECT table_name, region, earlier.row_count AS rows_before,
    coalesce(later.row_count, 0) AS rows_after, earlier.views AS views_before,
    coalesce(later.views, 0) AS views_after
FROM {{table_holdings}} AS earlier
LEFT JOIN (
    WITH stored_statistics AS (
        FROM stored_statistics
        WHERE video_id NOT IN (SELECT video_id FROM stored_statistics WHERE video_error_or_removed)
    )
    SELECT * FROM {{table_holdings}}
) AS later USING (table_name, region)
