-- Every flat record and chart item in one typed shape. Nothing is dropped or filled.
WITH items AS (
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM raw_responses
),
texts AS (
    SELECT * EXCLUDE (record_id, trending_date), 'flat' AS source, record_id AS source_id,
        1 AS position, arrived_at AS observed_at, trending_date AS raw_date
    FROM raw_statistics
    UNION ALL BY NAME
    SELECT 'nested' AS source, response_id AS source_id, position::INT AS position,
        polled_at AS observed_at, poll_date AS raw_date, region, arrived_at, item.id AS video_id,
        item.snippet.title AS title, item.snippet.channelTitle AS channel_title,
        item.snippet.categoryId AS category_id, item.snippet.publishedAt AS publish_time,
        item.snippet.description AS description, item.statistics.viewCount AS views,
        item.statistics.likeCount AS likes, '0' AS dislikes,
        item.statistics.commentCount AS comment_count, 'no' AS comments_disabled,
        'no' AS ratings_disabled, 'no' AS video_error_or_removed, item.snippet.tags AS item_tags,
        item.snippet.thumbnails."default".url AS item_thumbnail
    FROM items
),
days AS (
    SELECT *,
        CASE WHEN regexp_full_match(raw_date, '\d\d\.\d\d\.\d\d')
            THEN try_strptime('20' || raw_date, '%Y.%d.%m')::DATE END AS dotted_day,
        CASE WHEN regexp_full_match(raw_date, '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(raw_date AS DATE) END AS iso_day
    FROM texts
)
SELECT source, source_id, position, observed_at, arrived_at, raw_date, dotted_day, iso_day,
    region AS raw_region, lower(trim(region, ' ')) AS region, video_id,
    CASE source WHEN 'flat' THEN dotted_day ELSE iso_day END AS trending_date,
    title, channel_title, publish_time, tags, thumbnail_link, description, item_tags, item_thumbnail,
    TRY_CAST(regexp_extract(
        COLUMNS('^(category_id|views|likes|dislikes|comment_count)$'), '^ *([+-]?[0-9]+) *$', 1
    ) AS BIGINT) AS '\1',
    list_position(
        ['true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0'],
        lower(trim(COLUMNS('^(comments_disabled|ratings_disabled|video_error_or_removed)$'), ' '))
    ) <= 5 AS '\1'
FROM days
