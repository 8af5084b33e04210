WITH best AS (
    SELECT source, video_id, region, trending_date, title, views
    FROM {{typed_observations}}
    WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source, video_id, region, trending_date
        ORDER BY observed_at DESC, source_id DESC, position
    ) = 1
)
SELECT region, trending_date, count(*) - count(n.source) AS flat_only,
    count(*) - count(f.source) AS nested_only, count(f.source || n.source) AS in_both,
    count(f.source || n.source) FILTER (f.title IS DISTINCT FROM n.title) AS title_differs,
    count(*) FILTER (f.views <> n.views) AS views_differ,
    coalesce(sum(n.views - f.views), 0)::BIGINT AS view_gap,
    coalesce(max(abs(n.views - f.views)), 0) AS max_abs_gap
FROM (SELECT * FROM best WHERE source = 'flat') f
FULL JOIN (SELECT * FROM best WHERE source = 'nested') n USING (video_id, region, trending_date)
GROUP BY ALL
