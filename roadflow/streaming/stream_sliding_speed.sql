WITH windowed AS (
    SELECT *, to_timestamp((floor(epoch(publish_time) / 300) - unnest([0, 1, 2])) * 300) AS window_start
    FROM (SELECT DISTINCT * FROM segment_readings WHERE segment_id <> 0 AND speed >= 0)
)
SELECT window_start, street, direction, count(*) AS readings, avg(speed) AS mean_speed,
       min(speed) AS min_speed
FROM windowed
GROUP BY 1, 2, 3
