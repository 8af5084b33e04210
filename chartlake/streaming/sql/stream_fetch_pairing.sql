WITH calls AS {{checked_calls}}
SELECT chart.fetch_id, chart.run_at, chart.region, partner.fetch_id AS partner_id,
    (epoch_us(partner.fetched_at) - epoch_us(chart.fetched_at)) / 1e6 AS wait_seconds,
    CASE partner.good WHEN true THEN 'complete' WHEN false THEN 'failed' ELSE 'missing' END AS status
FROM calls chart
LEFT JOIN calls partner
    ON partner.kind = 'categories' AND partner.run_at = chart.run_at AND partner.region = chart.region
    AND partner.fetched_at BETWEEN chart.fetched_at AND chart.fetched_at + INTERVAL 30 SECOND
WHERE chart.kind = 'trending' AND chart.good
QUALIFY row_number() OVER (
    PARTITION BY chart.fetch_id ORDER BY partner.fetched_at, partner.fetch_id
) = 1
