SELECT * EXCLUDE (file_id), file_id
FROM {{reference_flatten}}
WHERE file_id IN (
    SELECT arg_max(file_id, (arrived_at, file_id))
    FROM {{parsed_category_files}}
    WHERE len(entries) > 0
    GROUP BY region
)
