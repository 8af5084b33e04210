SELECT *, together / videos_a AS confidence_ab, together / videos_b AS confidence_ba,
    together * (SELECT count(DISTINCT video_id) FROM {{tagged_rows}}) / (videos_a * videos_b) AS lift
FROM {{tag_links}}
WHERE tag_a < tag_b AND together >= 3
