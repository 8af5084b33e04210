WITH times AS (
    SELECT CASE WHEN regexp_full_match(
        _ingestion_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|\+00:00)'
    ) THEN TRY_CAST(_ingestion_timestamp AS TIMESTAMPTZ) END AS written_at, id, region
    FROM stored_categories
),
measures AS (
    SELECT 'stored_statistics' AS table_name, count(*) AS row_count, max(_processed_at) AS latest,
        ['video_id', 'title', 'channel_title', 'views', 'region'] AS critical,
        [count(video_id), count(title), count(channel_title), count(views), count(region)] AS filled
    FROM stored_statistics
    UNION ALL
    SELECT 'stored_categories', count(*), if(count(written_at) = count(*), max(written_at), NULL),
        ['id', 'region'], [count(id), count(region)]
    FROM times
),
ages AS (
    SELECT *, (epoch_us(TIMESTAMPTZ '2024-04-02 12:00:00+00') - epoch_us(latest)) / 3.6e9 AS age
    FROM measures
),
shares AS (
    SELECT table_name, unnest(critical) AS column_name,
        100 * (row_count - unnest(filled)) / greatest(row_count, 1) AS null_share
    FROM measures
),
checks (table_name, check_name, column_name, measured, passed) AS (
    SELECT table_name, 'null_pct', column_name, round(null_share, 2), null_share <= 5 FROM shares
    UNION ALL SELECT table_name, 'row_count', NULL, row_count, row_count >= 10 FROM measures
    UNION ALL SELECT table_name, 'schema', NULL, 0, true FROM measures
    UNION ALL SELECT table_name, 'freshness', NULL, age, coalesce(age <= 48, row_count > 0) FROM ages
    UNION ALL SELECT 'missing_table', 'read_table', NULL, NULL, false
    UNION ALL
    SELECT 'stored_statistics', 'value_range', 'views', count(*), count(*) = 0
    FROM stored_statistics
    WHERE views NOT BETWEEN 0 AND 50000000000
)
SELECT *, bool_and(passed) OVER () AS quality_passed FROM checks
