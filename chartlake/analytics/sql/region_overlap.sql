WITH debuts AS {{region_debuts}},
sizes AS (SELECT region, count(*) AS videos FROM debuts GROUP BY region),
common AS (
    SELECT a.region AS one, b.region AS other, b.debut - a.debut AS lag_days
    FROM debuts a
    JOIN debuts b USING (video_id)
)
SELECT a.region AS region_a, b.region AS region_b, a.videos AS videos_a, b.videos AS videos_b,
    count(lag_days) AS shared, shared / (a.videos + b.videos - shared) AS jaccard,
    count(*) FILTER (lag_days > 0) AS a_first, count(*) FILTER (lag_days < 0) AS b_first,
    count(*) FILTER (lag_days = 0) AS same_day, avg(lag_days) AS avg_lag_days
FROM sizes a
JOIN sizes b ON a.region < b.region
LEFT JOIN common ON one = a.region AND other = b.region
GROUP BY 1, 2, 3, 4
