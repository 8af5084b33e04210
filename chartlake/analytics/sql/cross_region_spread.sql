SELECT video_id, first(region ORDER BY debut, region) AS origin_region, first_day,
    count(*)::INT AS regions, list(region ORDER BY debut, region) AS route,
    list((debut - first_day)::INT ORDER BY debut) AS lag_days,
    count(*) FILTER (debut = first_day) > 1 AS shared_origin
FROM (SELECT *, min(debut) OVER (PARTITION BY video_id) AS first_day FROM {{region_debuts}})
GROUP BY ALL
