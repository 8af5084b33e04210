WITH uploads AS (
    SELECT upload_id, object_key,
        coalesce(nullif(regexp_extract(object_key, '(?:^|/)region=([^/]*)', 1), ''), 'unknown') AS region,
        row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) AS age
    FROM csv_uploads
)
SELECT upload_id, object_key, region,
    CASE WHEN age > 1 THEN 'replaced' WHEN count(f) = 0 THEN 'empty'
        WHEN bool_or(len(f) = 16) THEN 'loaded' ELSE 'malformed' END AS status,
    count(*) FILTER (len(f) = 16) AS loaded, count(*) FILTER (len(f) <> 16) AS malformed
FROM uploads
LEFT JOIN (SELECT object_key, f, 1 AS age FROM {{export_records}}) USING (object_key, age)
GROUP BY upload_id, object_key, region, age
