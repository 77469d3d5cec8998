segment_id, direction, from_street, date_trunc('second', last_update) AS last_update,
start_latitude, end_latitude, end_longitude, street_heading, to_street, speed::BIGINT AS speed,
$traffic_class AS traffic,
comments, start_longitude, street, TIMESTAMP '2024-03-18' AS processing_time
