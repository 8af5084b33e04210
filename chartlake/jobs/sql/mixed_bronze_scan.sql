WITH seen AS (
    SELECT 'flat' AS source, region, video_id,
        CASE WHEN regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')
            THEN try_strptime('20' || trending_date, '%Y.%d.%m')::DATE END AS trending_date,
        TRY_CAST(regexp_extract(views, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS views
    FROM {{load_csv_uploads}}
    WHERE object_key LIKE 'statistics/%'
    UNION ALL
    SELECT DISTINCT ON (source_id, position) source, raw_region, video_id, trending_date, views
    FROM {{typed_observations}}
    WHERE source = 'nested'
)
SELECT source, region, trending_date, count(*) AS observations, count(DISTINCT video_id) AS videos,
    sum(coalesce(views, 0))::BIGINT AS total_views
FROM seen
WHERE region IN ('ca', 'gb', 'us', 'in')
GROUP BY ALL
