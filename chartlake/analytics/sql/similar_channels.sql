WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY channel_title) AS tags
    FROM (SELECT DISTINCT channel_title, tag FROM {{tagged_rows}} WHERE channel_title IS NOT NULL)
    QUALIFY tags >= 5
)
SELECT a.channel_title AS channel_a, b.channel_title AS channel_b, count(*) AS shared_tags,
    count(*) / (a.tags + b.tags - count(*)) AS jaccard
FROM uses a
JOIN uses b ON a.tag = b.tag AND a.channel_title < b.channel_title
GROUP BY a.channel_title, b.channel_title, a.tags, b.tags
HAVING 5 * count(*) >= 2 * (a.tags + b.tags - count(*))
