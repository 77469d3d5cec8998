WITH $observations
SELECT floor((start_latitude + end_latitude) / 2 * 100)::INT AS cell_y,
       floor((start_longitude + end_longitude) / 2 * 100)::INT AS cell_x,
       hour(last_update)::INT AS hour_of_day, count(*) AS observations,
       count(DISTINCT segment_id) AS segments, avg(speed) AS mean_speed,
       avg((speed <= 9)::INT) AS heavy_share
FROM observed
WHERE $is_on_globe
GROUP BY 1, 2, 3
