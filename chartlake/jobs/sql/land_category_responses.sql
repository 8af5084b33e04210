SELECT region, poll_date, ingestion_id, document ->> '$.etag' AS etag,
    coalesce(json_array_length(document, '$.items'), 0)::BIGINT AS category_count
FROM {{checked_calls}}
WHERE good AND kind = 'categories'
QUALIFY row_number() OVER (PARTITION BY region, poll_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
