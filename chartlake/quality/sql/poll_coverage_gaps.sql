WITH polls AS (
    SELECT lower(trim(region, ' ')) AS region, len(items) > 0 AS has_items,
        time_bucket(INTERVAL 6 HOUR, timezone('UTC', polled_at)) AS slot
    FROM raw_responses
),
expected AS (
    SELECT unnest(['us', 'gb', 'ca', 'de', 'fr', 'in', 'jp', 'kr', 'mx', 'ru']) AS region, slot
    FROM (SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 6 HOUR)) AS slot FROM polls)
),
missed AS (
    SELECT *, slot - to_hours(6 * row_number() OVER (PARTITION BY region ORDER BY slot)) AS gap
    FROM expected
    ANTI JOIN (SELECT * FROM polls WHERE has_items) USING (region, slot)
)
SELECT region, timezone('UTC', min(slot)) AS gap_start,
    timezone('UTC', max(slot) + INTERVAL 6 HOUR) AS gap_end, count(*) AS missed_slots
FROM missed
GROUP BY region, gap
