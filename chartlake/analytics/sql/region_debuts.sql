-- Each video's first chart day in each of its regions.
SELECT video_id, region, min(trending_date) AS debut
FROM stored_statistics
WHERE trending_date IS NOT NULL
GROUP BY ALL
