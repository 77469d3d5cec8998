SELECT $publish_minute AS window_start, $traffic_class AS traffic,
       count(DISTINCT (segment_id, last_update)) AS readings
FROM segment_readings
WHERE $is_usable
GROUP BY 1, 2
