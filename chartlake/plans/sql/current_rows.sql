-- The last processed row of each video, region and chart day.
SELECT DISTINCT ON (video_id, region, trending_date) *
FROM stored_statistics
WHERE trending_date IS NOT NULL
ORDER BY video_id, region, trending_date, _processed_at DESC
