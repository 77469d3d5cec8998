SELECT DISTINCT message_id, line_no, publish_time, segment_id, last_update, speed,
       CASE WHEN segment_id = 0 THEN 'unset_segment_id' ELSE 'unset_speed' END AS reason
FROM segment_readings
WHERE NOT $is_stale AND (segment_id = 0 OR speed = -2)
