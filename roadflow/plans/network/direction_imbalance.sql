WITH $observations,
$junctions,
hourly AS (
    SELECT segment_id, origin, target, hour(observed.last_update)::INT AS hour_of_day,
           avg(observed.speed) AS speed
    FROM observed JOIN roads USING (segment_id) GROUP BY 1, 2, 3, 4
)
SELECT a.segment_id, b.segment_id AS opposite_id, a.hour_of_day,
       a.speed AS mean_speed, b.speed AS opposite_speed,
       CASE WHEN a.speed = b.speed THEN 1
            ELSE least(a.speed, b.speed) / greatest(a.speed, b.speed) END AS speed_ratio
FROM hourly AS a
JOIN hourly AS b ON a.origin = b.target AND a.target = b.origin AND a.hour_of_day = b.hour_of_day
WHERE a.segment_id < b.segment_id
