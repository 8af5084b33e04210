WITH points AS (
    SELECT category_id, ln(views) AS x, ln(likes) AS y
    FROM {{current_rows}}
    WHERE likes > 0 AND views BETWEEN 1 AND 50000000000
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY trending_date DESC, region) = 1
)
SELECT category_id, count(*) AS videos, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
FROM points
GROUP BY category_id
HAVING count(*) >= 3
