WITH pieces AS (
    SELECT *, string_split(description, '://') AS parts FROM {{current_rows}}
),
links AS (
    SELECT *, unnest(parts[:-2]) AS head, unnest(parts[2:]) AS tail FROM pieces
)
SELECT regexp_replace(rtrim(lower(regexp_extract(tail, '^[A-Za-z0-9.-]*')), '.'), '^www\.', '')
        AS host,
    count(DISTINCT video_id) AS videos, count(DISTINCT channel_title) AS channels,
    count(DISTINCT region) AS regions, min(trending_date) AS first_day, max(trending_date) AS last_day
FROM links
WHERE regexp_matches(head, '[Hh][Tt][Tt][Pp][Ss]?$') AND host <> ''
GROUP BY ALL
