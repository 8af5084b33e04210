-- Each logged call once, with its body as a document only if the call was good.
SELECT DISTINCT fetch_id, run_at, lower(trim(region, ' ')) AS region, kind, fetched_at,
    if(error_text IS NULL AND json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL)
        AS document,
    document IS NOT NULL AS good,
    strftime(timezone('UTC', run_at), '%Y%m%d_%H%M%S') AS ingestion_id,
    strftime(timezone('UTC', run_at), '%Y-%m-%d') AS poll_date,
    strftime(timezone('UTC', run_at), '%H') AS poll_hour
FROM fetch_results
