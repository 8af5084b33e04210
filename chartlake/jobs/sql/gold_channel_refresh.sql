SELECT region, channel_title, total_videos, total_views, peak_views, times_trending, first_trending,
    last_trending, rank_in_region
FROM {{gold_channel_analytics}}
