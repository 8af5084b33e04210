-- The Gold definition applied to freshly loaded tables, which stand in for the stored ones.
WITH silver AS {{silver_statistics}},
stored_categories AS {{stream_reference_refresh}},
stored_statistics AS (
    SELECT *
    FROM silver
    WHERE (
        SELECT count(*) >= 10 AND max(views) <= 50000000000
            AND 100 * least(count(title), count(channel_title)) >= 95 * count(*)
        FROM silver
    )
)
SELECT * FROM {{gold_category_analytics}}
