WITH RECURSIVE seen AS (
    SELECT DISTINCT video_id, channel_title FROM stored_statistics WHERE channel_title IS NOT NULL
),
links AS (
    SELECT DISTINCT a.channel_title, b.channel_title AS other
    FROM seen a
    JOIN seen b USING (video_id)
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.channel_title, links.other FROM reach JOIN links ON links.channel_title = reach.other
)
SELECT reach.channel_title, min(other) AS group_title, count(DISTINCT other) AS group_size,
    count(DISTINCT video_id) AS group_videos
FROM reach
JOIN seen ON seen.channel_title = other
GROUP BY ALL
