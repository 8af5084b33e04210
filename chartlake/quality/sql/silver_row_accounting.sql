WITH fates AS (
    SELECT source, region,
        CASE WHEN video_id IS NULL THEN 'null_id'
            WHEN trending_date IS NULL THEN 'bad_date'
            WHEN source = 'flat' AND bool_or(source = 'nested') OVER same_key THEN 'lost_to_nested'
            WHEN row_number() OVER (
                same_key ORDER BY source DESC, observed_at DESC, source_id DESC, position
            ) > 1 THEN 'superseded'
            WHEN views < 0 THEN 'negative_views'
            ELSE 'published' END AS fate
    FROM {{typed_observations}}
    WINDOW same_key AS (PARTITION BY video_id, region, trending_date)
)
SELECT source, region, count(*) AS observations, count(*) FILTER (fate = 'null_id') AS null_id,
    count(*) FILTER (fate = 'bad_date') AS bad_date,
    count(*) FILTER (fate = 'lost_to_nested') AS lost_to_nested,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'negative_views') AS negative_views,
    count(*) FILTER (fate = 'published') AS published
FROM fates
GROUP BY ALL
