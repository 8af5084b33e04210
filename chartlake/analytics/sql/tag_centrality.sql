WITH RECURSIVE links AS MATERIALIZED {{tag_links}},
nodes AS MATERIALIZED (
    SELECT tag_a AS tag, count(*) AS neighbours, sum(together)::BIGINT AS strength,
        1 / count(*) OVER () AS even_share
    FROM links
    GROUP BY tag_a
),
ranks AS (
    SELECT 0 AS step, tag, even_share AS score FROM nodes
    UNION ALL
    SELECT step + 1, tag_b, 0.15 * even_share + 0.85 * sum(score * together / strength)
    FROM ranks
    JOIN nodes USING (tag)
    JOIN links ON tag_a = tag
    WHERE step < 15
    GROUP BY step, tag_b, even_share
)
SELECT tag, neighbours, strength, score FROM ranks JOIN nodes USING (tag) WHERE step = 15
