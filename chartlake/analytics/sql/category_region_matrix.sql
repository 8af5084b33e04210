SELECT category_name,
    count(DISTINCT video_id) FILTER (region = 'us') AS videos_us,
    count(DISTINCT video_id) FILTER (region = 'gb') AS videos_gb,
    count(DISTINCT video_id) FILTER (region = 'ca') AS videos_ca,
    count(DISTINCT video_id) FILTER (region = 'de') AS videos_de,
    count(DISTINCT video_id) FILTER (region = 'fr') AS videos_fr,
    count(DISTINCT video_id) FILTER (region = 'in') AS videos_in,
    count(DISTINCT video_id) FILTER (region = 'jp') AS videos_jp,
    count(DISTINCT video_id) FILTER (region = 'kr') AS videos_kr,
    count(DISTINCT video_id) FILTER (region = 'mx') AS videos_mx,
    count(DISTINCT video_id) FILTER (region = 'ru') AS videos_ru,
    count(DISTINCT video_id) AS videos_all
FROM {{enriched_rows}}
GROUP BY category_name
