WITH $observations
SELECT segment_id, date_trunc('hour', last_update) AS hour_start, count(*) AS observations,
       avg(speed) AS mean_speed, min(speed) AS min_speed, max(speed) AS max_speed,
       count(*) FILTER (speed <= 9) AS heavy_count,
       count(*) FILTER (speed BETWEEN 10 AND 20) AS medium_count,
       count(*) FILTER (speed > 20) AS free_count
FROM observed
GROUP BY 1, 2
