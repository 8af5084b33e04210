SELECT TRY_CAST(regexp_extract(id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS category_id,
    min(snippet_title) AS category_name
FROM stored_categories
WHERE category_id IS NOT NULL AND snippet_title IS NOT NULL
GROUP BY 1
