SELECT region, ingestion_id, poll_date, poll_hour,
    coalesce(json_array_length(document, '$.items'), 0)::BIGINT AS video_count,
    list_filter(document ->> '$.items[*].id', lambda id: id IS NOT NULL) AS video_ids
FROM {{checked_calls}}
WHERE good AND kind = 'trending'
QUALIFY row_number() OVER (
    PARTITION BY region, ingestion_id ORDER BY fetched_at DESC, fetch_id DESC
) = 1
