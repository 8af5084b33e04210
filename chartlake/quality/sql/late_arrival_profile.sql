WITH delays AS (
    SELECT source, region, (timezone('UTC', min(arrived_at))::DATE - trending_date)::INT AS delay_days
    FROM {{typed_observations}}
    WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
    GROUP BY source, video_id, region, trending_date
)
SELECT source, region, delay_days, count(*) AS key_count,
    100 * sum(count(*)) OVER (feed ORDER BY delay_days) / sum(count(*)) OVER feed AS complete_pct
FROM delays
GROUP BY source, region, delay_days
WINDOW feed AS (PARTITION BY source, region)
