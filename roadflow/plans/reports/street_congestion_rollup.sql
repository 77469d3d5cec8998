WITH $observations
SELECT (grouping(update_date) + grouping(street) + grouping(direction))::INT AS rollup_level,
       update_date, street, direction, count(*) AS observations,
       count(DISTINCT segment_id) AS segments, avg(speed) AS mean_speed,
       avg((speed <= 9)::INT) AS heavy_share, avg((speed BETWEEN 10 AND 20)::INT) AS medium_share
FROM (SELECT *, last_update::DATE AS update_date FROM observed)
GROUP BY ROLLUP (update_date, street, direction)
HAVING count(*) > 0
