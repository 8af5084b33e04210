-- The Silver load, with the last good chart call of each region and run as its only input.
WITH raw_statistics AS (SELECT * FROM raw_statistics WHERE false),
raw_responses AS (
    SELECT fetch_id AS response_id, region, poll_date, run_at AS polled_at, run_at AS arrived_at,
        json_transform(document -> '$.items', '[{
            "id": "TEXT",
            "snippet": {
                "title": "TEXT", "channelTitle": "TEXT", "categoryId": "TEXT",
                "publishedAt": "TEXT", "description": "TEXT", "tags": ["TEXT"],
                "thumbnails": {"default": {"url": "TEXT"}}
            },
            "statistics": {"viewCount": "TEXT", "likeCount": "TEXT", "commentCount": "TEXT"}
        }]') AS items
    FROM {{checked_calls}}
    WHERE good AND kind = 'trending'
    QUALIFY row_number() OVER (
        PARTITION BY region, ingestion_id ORDER BY fetched_at DESC, fetch_id DESC
    ) = 1
)
SELECT * FROM {{silver_statistics}}
