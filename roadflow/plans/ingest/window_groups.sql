SELECT $publish_minute AS window_start, $publish_minute + INTERVAL 60 SECOND AS window_end,
       segment_id, count(*) AS reading_count,
       list({'last_update': last_update, 'speed': speed} ORDER BY last_update, speed) AS readings
FROM segment_readings
WHERE $is_usable
GROUP BY 1, 2, 3
