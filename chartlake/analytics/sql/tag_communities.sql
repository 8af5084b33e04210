WITH RECURSIVE links AS MATERIALIZED (
    SELECT tag_a, tag_b, together
    FROM {{tag_links}}
    WHERE together >= 2 AND 10 * together >= videos_a AND 10 * together >= videos_b
),
voters AS MATERIALIZED (
    SELECT * FROM links UNION ALL SELECT tag_a, tag_a, max(together) FROM links GROUP BY tag_a
),
labelled AS (
    SELECT DISTINCT 0 AS step, tag_a AS tag, tag_a AS community FROM links
    UNION ALL
    SELECT step + 1, tag_b, first(community ORDER BY votes DESC, community)
    FROM (
        SELECT step, tag_b, community, sum(together) AS votes
        FROM labelled
        JOIN voters ON tag_a = tag
        WHERE step < 10
        GROUP BY ALL
    )
    GROUP BY step, tag_b
)
SELECT tag, community, count(*) OVER (PARTITION BY community) AS community_size
FROM labelled
WHERE step = 10
