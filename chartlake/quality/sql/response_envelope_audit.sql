WITH responses AS (
    SELECT * REPLACE (lower(trim(region, ' ')) AS region), coalesce(len(items), 0) AS item_count,
        list_transform(items, lambda item: item.id) AS ids,
        count(*) OVER (PARTITION BY response_id) AS deliveries
    FROM raw_responses
),
findings AS (
    SELECT response_id, unnest([
        if(item_count = 0, 'no_items', NULL),
        if(ingest_meta IS NULL, 'no_metadata', NULL),
        if(ingest_meta.video_count <> item_count, 'count_mismatch', NULL),
        if(lower(trim(ingest_meta.region, ' ')) <> region, 'region_mismatch', NULL),
        if(poll_date <> strftime(timezone('UTC', polled_at), '%Y-%m-%d')
            OR poll_hour <> strftime(timezone('UTC', polled_at), '%H'), 'folder_mismatch', NULL),
        if(list_unique(ids) < list_count(ids), 'repeated_video', NULL),
        if(deliveries > 1, 'redelivered', NULL)
    ]) AS problem, region, polled_at
    FROM responses
)
SELECT DISTINCT * FROM findings WHERE problem IS NOT NULL
