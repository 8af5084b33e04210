SELECT file_id, region, id, kind, etag, snippet_channel_id, snippet_title, snippet_assignable,
    _source_file
FROM {{category_entries}}
QUALIFY position = max(position) OVER (PARTITION BY file_id, id)
