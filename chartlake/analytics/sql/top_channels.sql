SELECT region, rank_in_region, channel_title, total_views, total_videos,
    100::DOUBLE * total_views / nullif(sum(total_views) OVER (PARTITION BY region), 0) AS share_pct
FROM {{gold_channel_analytics}}
QUALIFY rank_in_region <= 10
