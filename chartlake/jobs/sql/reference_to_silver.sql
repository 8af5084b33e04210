WITH loaded AS (SELECT * EXCLUDE (file_id) FROM {{stream_reference_refresh}})
SELECT * FROM loaded
UNION ALL BY NAME
SELECT * EXCLUDE (_ingestion_timestamp)
FROM stored_categories
WHERE region NOT IN (SELECT region FROM loaded)
