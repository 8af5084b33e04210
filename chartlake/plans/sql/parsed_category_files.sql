-- Each category file once, with its decoded key, its region and its entries as JSON.
WITH files AS (
    SELECT DISTINCT file_id, arrived_at, url_decode(replace(object_key, '+', ' ')) AS source_file,
        if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS document
    FROM category_files
)
SELECT file_id, arrived_at, source_file,
    nullif(regexp_extract(source_file, '(?:^|/)region=([^/]*)', 1), '') AS folder_region,
    coalesce(folder_region, 'unknown') AS region,
    coalesce(json_type(document, '$.items') = 'ARRAY', false) AS is_list,
    CASE WHEN is_list THEN json_extract(document, '$.items[*]')
        WHEN document IS NOT NULL THEN [document::JSON] END AS entries
FROM files
