WITH rates AS (
    SELECT video_id, region, trending_date, category_id,
        100 * (likes::DOUBLE + dislikes + comment_count) / views AS rate,
        median(rate) OVER (PARTITION BY region, category_id) AS median_rate
    FROM {{current_rows}}
    WHERE views > 0
)
SELECT *,
    0.6745 * (rate - median_rate) / nullif(median(abs(rate - median_rate)) OVER peers, 0) AS score
FROM rates
WINDOW peers AS (PARTITION BY region, category_id)
QUALIFY count(*) OVER peers >= 20 AND abs(score) > 3.5
