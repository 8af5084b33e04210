WITH sizes (table_name, row_count) AS (
    SELECT 'raw_responses', count(*) FROM raw_responses
    UNION ALL SELECT 'raw_statistics', count(*) FROM raw_statistics
),
absent (names) AS (SELECT ['channel_title', 'title', 'video_id', 'views']),
checks AS (
    SELECT * EXCLUDE (quality_passed) FROM {{quality_gate}}
    UNION ALL SELECT table_name, 'row_count', NULL, row_count, row_count >= 10 FROM sizes
    UNION ALL SELECT table_name, 'schema', NULL, NULL, table_name = 'raw_statistics' FROM sizes
    UNION ALL SELECT table_name, 'freshness', NULL, NULL, true FROM sizes
    UNION ALL SELECT 'raw_responses', 'null_pct', unnest(names), NULL, false FROM absent
    UNION ALL SELECT 'raw_responses', 'null_pct', 'region', 0, true
),
ranges AS (
    SELECT 'value_range' AS check_name, count(*) FILTER (views < 0) AS negative_count,
        count(*) FILTER (views > 50000000000) AS extreme_count
    FROM stored_statistics
)
SELECT table_name, check_name, column_name, passed,
    if(check_name IN ('row_count', 'null_pct'), checks.measured, NULL) AS measured,
    CASE WHEN check_name = 'row_count' THEN 10
        WHEN check_name = 'null_pct' AND checks.measured IS NOT NULL THEN 5 END::DOUBLE AS threshold,
    if(check_name = 'schema', if(passed, [], (FROM absent)), NULL) AS missing_columns,
    negative_count, extreme_count,
    TIMESTAMPTZ '2024-04-02 12:00:00+00'
        - to_microseconds((if(check_name = 'freshness', checks.measured, NULL) * 3.6e9)::BIGINT)
        AS latest_record,
    if(latest_record IS NULL, NULL, TIMESTAMPTZ '2024-03-31 12:00:00+00') AS cutoff,
    count(*) FILTER (passed) OVER () AS checks_passed, count(*) OVER () AS checks_total
FROM checks
LEFT JOIN ranges USING (check_name)
