-- Every two tags that some video has both of, once in each direction.
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS videos
    FROM (SELECT DISTINCT video_id, tag FROM {{tagged_rows}})
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together, a.videos AS videos_a,
    b.videos AS videos_b
FROM uses a
JOIN uses b ON a.video_id = b.video_id AND a.tag <> b.tag
GROUP BY ALL
