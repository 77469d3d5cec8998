SELECT segment_id, last_update, speed, $traffic_class AS traffic, street, direction, comments,
       publish_time
FROM segment_readings
WHERE $is_usable
QUALIFY row_number() OVER (
    PARTITION BY segment_id ORDER BY last_update DESC, publish_time, message_id, line_no
) = 1
