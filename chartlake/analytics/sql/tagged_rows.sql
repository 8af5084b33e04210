-- Each current row once per distinct tag.
SELECT DISTINCT video_id, region, trending_date, channel_title, views, lower(trim(piece, ' "')) AS tag
FROM (SELECT *, unnest(string_split(tags, '|')) AS piece FROM {{current_rows}})
WHERE tag NOT IN ('', '[none]')
