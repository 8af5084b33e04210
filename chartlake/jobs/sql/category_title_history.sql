WITH titles AS (
    SELECT region, id, arrived_at, file_id, arg_max(snippet_title, position) AS title
    FROM {{category_entries}}
    WHERE is_list AND id IS NOT NULL AND snippet_title IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *, title IS DISTINCT FROM
        lag(title) OVER (PARTITION BY region, id ORDER BY arrived_at, file_id) AS changed
    FROM titles
),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY region, id ORDER BY arrived_at, file_id)::INT
        AS version_no
    FROM changes
)
SELECT region, id, version_no, title, min(arrived_at) AS valid_from,
    lead(min(arrived_at)) OVER (PARTITION BY region, id ORDER BY version_no) AS valid_to,
    count(*) AS files
FROM numbered
GROUP BY region, id, version_no, title
