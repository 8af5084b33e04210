WITH places AS (SELECT video_id, region, trending_date FROM {{current_rows}}),
yesterday AS (SELECT video_id, region, trending_date + 1 AS trending_date, 1 AS was_on FROM places),
today AS (SELECT * FROM places JOIN {{region_debuts}} USING (video_id, region))
SELECT region, trending_date, count(debut) AS videos,
    count(*) FILTER (debut = trending_date) AS debuts, count(debut) FILTER (was_on = 1) AS stayed,
    videos - debuts - stayed AS returned, count(*) - count(debut) AS dropped,
    100 * (debuts + returned) / videos AS turnover_pct
FROM today
FULL JOIN yesterday USING (video_id, region, trending_date)
GROUP BY 1, 2
HAVING videos > 0
