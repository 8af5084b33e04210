-- The current rows with their publication time in UTC, null where it is unreadable.
SELECT *, CASE WHEN regexp_full_match(
    publish_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|\+00:00)'
) THEN TRY_CAST(publish_time[:19] AS TIMESTAMP) END AS published_at
FROM {{current_rows}}
