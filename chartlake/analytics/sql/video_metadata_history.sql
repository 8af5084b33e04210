WITH steps AS (
    SELECT *, (title, channel_title, category_id) IS DISTINCT FROM
        lag((title, channel_title, category_id))
        OVER (PARTITION BY video_id, region ORDER BY trending_date) AS changed
    FROM {{current_rows}}
),
numbered AS (
    SELECT *, count(*) FILTER (changed)
        OVER (PARTITION BY video_id, region ORDER BY trending_date)::INT AS version_no
    FROM steps
)
SELECT video_id, region, version_no, title, channel_title, category_id,
    min(trending_date) AS valid_from,
    lead(min(trending_date)) OVER (PARTITION BY video_id, region ORDER BY version_no) AS valid_to,
    count(*) AS days_seen
FROM numbered
GROUP BY video_id, region, version_no, title, channel_title, category_id
