-- The records of each key's latest upload, split into their fields `f`, however many there are.
WITH files AS (
    SELECT object_key, list_filter(
        regexp_extract_all(ltrim(body, chr(65279)), '(?:"[^"]*"|[^"\n])+'),
        lambda line: line <> chr(13)
    ) AS lines
    FROM csv_uploads
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
)
SELECT object_key,
    coalesce(nullif(regexp_extract(object_key, '(?:^|/)region=([^/]*)', 1), ''), 'unknown') AS region,
    list_transform(
        regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda text: nullif(if(text LIKE '"%', replace(text[2:-2], '""', '"'), text), '')
    ) AS f
FROM (SELECT object_key, unnest(lines[2:]) AS line FROM files)
