-- The best dated observation of each video, region and day, negative views included.
SELECT *
FROM {{cleaned_observations}}
WHERE trending_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id, region, trending_date ORDER BY standing DESC) = 1
