WITH weeks AS (
    SELECT date_trunc('week', trending_date)::DATE AS week_start, tag,
        count(DISTINCT video_id) AS videos
    FROM {{tagged_rows}}
    GROUP BY ALL
)
SELECT w.*, coalesce(p.videos, 0) AS previous_videos,
    (w.videos + 1) / (previous_videos + 1) AS growth,
    NOT EXISTS (SELECT 1 FROM weeks e WHERE e.tag = w.tag AND e.week_start < w.week_start) AS is_new
FROM weeks w
LEFT JOIN weeks p ON p.tag = w.tag AND p.week_start = w.week_start - 7
WHERE w.videos >= greatest(3, 2 * previous_videos)
    AND w.week_start > (SELECT min(trending_date) FROM stored_statistics)
