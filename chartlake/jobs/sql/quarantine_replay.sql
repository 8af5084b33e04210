WITH tried AS (
    SELECT * REPLACE (
        CASE WHEN source = 'nested' THEN timezone('UTC', observed_at)::DATE
            WHEN regexp_full_match(raw_date, ' *\d{4}-\d\d-\d\d *') THEN TRY_CAST(raw_date AS DATE)
        END AS trending_date
    )
    FROM {{cleaned_observations}}
    WHERE trending_date IS NULL
)
SELECT video_id, region, trending_date, source, source_id, raw_date, views
FROM tried
WHERE trending_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id, region, trending_date ORDER BY standing DESC) = 1
