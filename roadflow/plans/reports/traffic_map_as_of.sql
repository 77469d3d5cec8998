SELECT segment_id, last_update, speed, $traffic_class AS traffic, street, direction,
       start_latitude, start_longitude, end_latitude, end_longitude,
       (epoch_us(TIMESTAMP '2024-03-15 17:30:00') - epoch_us(last_update)) / 1e6 AS age_seconds
FROM segment_readings
WHERE publish_time <= TIMESTAMPTZ '2024-03-15 17:30:00+00' AND segment_id <> 0 AND speed <> -2
  AND NOT (speed = -1 AND last_update < TIMESTAMP '2024-03-12 17:30:00')
QUALIFY row_number() OVER (
    PARTITION BY segment_id ORDER BY last_update DESC, publish_time, message_id, line_no
) = 1
