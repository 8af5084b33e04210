WITH titles AS (
    SELECT video_id, category_id, regexp_extract_all(lower(title), '[\p{L}\p{M}]{2,}') AS words
    FROM {{current_rows}}
    WHERE title IS NOT NULL AND category_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY trending_date DESC, region) = 1
),
terms AS (
    SELECT category_id, term, count(DISTINCT video_id) AS videos
    FROM (SELECT *, unnest(words) AS term FROM titles)
    GROUP BY ALL
),
scored AS (
    SELECT *,
        videos * ln(count(DISTINCT category_id) OVER () / count(*) OVER (PARTITION BY term)) AS score
    FROM terms
)
SELECT category_id,
    row_number() OVER (PARTITION BY category_id ORDER BY round(score, 6) DESC, term)::INT AS term_rank,
    term, videos, score
FROM scored
WHERE score > 0
QUALIFY term_rank <= 20
