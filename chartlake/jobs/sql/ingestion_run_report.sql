WITH tried AS (
    SELECT run_at, ingestion_id, region, bool_or(good AND kind = 'trending') AS has_chart,
        bool_or(good AND kind = 'categories') AS has_list
    FROM {{checked_calls}}
    GROUP BY ALL
)
SELECT run_at, ingestion_id, count(*) AS regions,
    count(*) FILTER (has_chart AND has_list) AS succeeded,
    coalesce(list(region ORDER BY region) FILTER (NOT has_chart), []) AS failed_trending,
    coalesce(list(region ORDER BY region) FILTER (has_chart AND NOT has_list), [])
        AS failed_categories,
    NOT bool_and(has_chart AND has_list) AS alert
FROM tried
GROUP BY ALL
